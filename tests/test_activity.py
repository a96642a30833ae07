"""The four joins of profile updates and activity, against all pairs compared one by one."""

import collections

import pytest

from keyline.functions import epoch_ms
from keyline.sources.logs import read_log
from keyline.streaming import activity
from tests.test_streams import _grow_and_run


def _expected(spark, data):
    """Rows of each output by comparing each user's records with one another."""
    log = read_log(spark, data, "user_log").where("not is_delete")
    records = sorted({(r.seq, r.t, r.log_partition, r.record_key, bool(r.active))
                      for r in log.withColumn("t", epoch_ms("ts")).collect()})
    clocks, reached, by_user = {}, {}, collections.defaultdict(list)
    for seq, t, part, key, active in records:
        clocks[seq] = reached[part] = max(t, reached.get(part, t))
        by_user[key].append((seq, t, active))
    found = collections.Counter()
    for form, (before, after, grace, how) in activity.FORMS.items():
        for key, mine in by_user.items():
            met = set()
            for left, lt, _ in (r for r in mine if r[2] and key is not None):
                for right, rt, _ in (r for r in mine if not r[2]):
                    first, reach = (lt, after) if left < right else (rt, before)
                    if -before <= rt - lt <= after and first + reach + grace >= clocks[max(left, right)]:
                        found[activity.output_name(form), key, left, right] += 1
                        met |= {left, right}
            for seq, t, active in mine:
                kept = how == "full" or how == "left" and active
                if kept and seq not in met and t + activity.BAND_MS >= clocks[seq]:
                    found[activity.output_name(form), key, *((seq, None) if active else (None, seq))] += 1
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_and_restarts_do_not_change_the_joins(spark, data_root, tmp_path, scale):
    data, (src, out, ck) = f"{data_root}/{scale}", (f"{tmp_path}/{x}" for x in ("src", "out", "ck"))
    (tmp_path / "src").mkdir()
    _grow_and_run(data, src, ["user_log"], 2, lambda: activity.run_activity_joins(spark, src, out, ck))
    expected = _expected(spark, data)
    assert collections.Counter(map(tuple, activity.joined_activity(spark, out).collect())) == expected
    closed = collections.Counter(map(tuple, activity.joined_activity(spark, out, with_waiting=False).collect()))
    assert closed <= expected and any(None in row for row in closed)
