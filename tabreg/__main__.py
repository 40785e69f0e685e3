"""Run one batch job over a data folder and write its result as Parquet.

    spark-submit --py-files tabreg.zip -m tabreg price_model_run /data/housing /data/out/leaderboard
    python -m tabreg describe_features /data/housing /tmp/describe
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tabreg.plans import jobs

JOBS = {
    name: getattr(jobs, name)
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tabreg", description="Run a tabreg batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding sale_records.parquet and new_listings.parquet")
    parser.add_argument("output", help="folder to write the job's result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabreg-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
