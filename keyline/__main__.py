"""Run one job over a data folder: ``python -m keyline JOB DATA_DIR [OUTPUT]``.

Without OUTPUT the first rows are shown; with it the result is written there
as Parquet.  ``python -m keyline --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from keyline.plans import (arrivals, consumers, directory, ingest, joins, readings, routing, stats, streams,
                           tables, topics)
from keyline.session import build_session

MODULES = [tables, consumers, routing, stats, readings, joins, ingest, directory, streams, arrivals, topics]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and str(sig.return_annotation) == "DataFrame"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m keyline", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
