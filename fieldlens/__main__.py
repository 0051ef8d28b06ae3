"""Run one job and write its result as Parquet.

    python -m fieldlens JOB TABLES_DIR OUTPUT_DIR [--conf key=value ...]

``JOB`` is any ``(spark, tables_dir)`` function of the ``fieldlens.plans``
modules, for example ``profile_all_columns_exact`` or
``run_profile_requests``.  The session uses ``RECOMMENDED_CONF`` plus the
given settings; on a cluster pass ``--conf spark.checkpoint.dir=<shared
folder>``.  Typically launched with ``spark-submit -m`` or ``spark-submit``
on this module's path.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import fieldlens.plans
from fieldlens.session import RECOMMENDED_CONF


def available_jobs() -> dict:
    """Job functions of the plans modules, by name."""
    jobs = {}
    for info in pkgutil.iter_modules(fieldlens.plans.__path__):
        if info.name == "reference_sql":
            continue
        module = importlib.import_module(f"fieldlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_")
            if public and fn.__module__ == module.__name__ and params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m fieldlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"fieldlens {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for setting in args.conf:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
