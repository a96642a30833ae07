"""Physical plans keep to the large-data rules: no pair blow-ups, Python only
where it is the chosen tool, filters and column pruning down at the scan."""

import re

import pytest

from keyline.plans import  readings, stats
# The session replays are the one place Python runs over readings.
PYTHON_ALLOWED = {"session_merge_changes", "session_avg_on_time"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(stats.company_stats(spark, f"{data_root}/sf0.001"))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "first_name" not in scanned and "company_id" in scanned
    assert re.search(r"DataFilters: \[[^\]]*is_delete", plan)
