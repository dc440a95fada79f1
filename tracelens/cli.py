"""Command line: run one analysis over a folder of trace tables and print or save it.

    python -m tracelens.cli machine_cpu_distribution /data/trace
    python -m tracelens.cli machine_load /data/trace --output /data/out/machine_load
    python -m tracelens.cli --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tracelens import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracelens", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="analysis name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the trace tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    if args.list or not args.analysis:
        print("\n".join(available()))
        return 0
    if args.analysis not in available() or not args.root:
        parser.error("give an analysis name from --list and a root folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tracelens-{args.analysis}").getOrCreate()
    result = getattr(jobs, args.analysis)(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
