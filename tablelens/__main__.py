"""Run one analysis job and write its result as Parquet.

    python -m tablelens <module>.<job> <input folder> <output path> [--mode overwrite]

``<module>`` is a module of ``tablelens.plans`` (for example
``cleaning_jobs.invalid_row_removal`` or ``workflow.purchase_analysis``). The
session comes from the environment (spark-submit settings or defaults), so
cluster, checkpoint folder and adaptive-execution settings are the caller's.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in tablelens.plans")
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    module_name, _, function = args.job.rpartition(".")
    module = importlib.import_module(f"tablelens.plans.{module_name}")
    job = getattr(module, function)
    spark = SparkSession.builder.appName(f"tablelens {args.job}").getOrCreate()
    job(spark, args.folder).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
