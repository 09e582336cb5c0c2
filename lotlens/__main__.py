"""Command line: run one job over a table folder and save its result.

    python -m lotlens lot_summary s3://plant/tables s3://plant/reports/lot_summary
    spark-submit --py-files lotlens.zip lotlens/__main__.py audit_tables <tables> <output>
    python -m lotlens --list

The result is written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lotlens.plans import runners


def jobs() -> dict[str, object]:
    """Runner functions taking (spark, root), by name."""
    out = {}
    for name, fn in inspect.getmembers(runners, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runners.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lotlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root or not args.output:
        parser.error("give a known job, the table folder and an output folder")
    spark = SparkSession.builder.appName(f"lotlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
