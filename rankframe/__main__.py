"""Run one batch job from the command line and save its result as Parquet.

    python -m rankframe happiness_index /data/weather /results/ranking
    spark-submit --py-files rankframe.zip rankframe/__main__.py happiness_index /data/weather /results/ranking
    python -m rankframe --list

Every ``<name>_job(spark, data_dir)`` of the ``rankframe.plans`` modules is a job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rankframe.plans import approximate, features, index, models, readings_reports, totals

MODULES = [totals, features, index, readings_reports, approximate, models]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr.removesuffix("_job")] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rankframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet dataset per input table")
    parser.add_argument("out", nargs="?", help="where to save the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and an output path")
    spark = SparkSession.builder.appName(f"rankframe-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
