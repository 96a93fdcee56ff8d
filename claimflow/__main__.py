"""Run one job by name: ``python -m claimflow <job> <tables_dir> [--output PATH] [--show N]``.

Under spark-submit the session comes from the submit settings; jobs that write
tables need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimflow.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimflow", description="Run a claimflow job by name.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the source tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"claimflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
