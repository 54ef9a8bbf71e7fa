"""Command line: run one job over a folder of delivered tables and write its result.

    python -m marquee list
    python -m marquee run monthly_gross --source /data/boxoffice --output /data/out/monthly_gross

The same module can be handed to ``spark-submit`` (with the package on the
Python path); the session then takes its master and settings from
``spark-submit``, and only unset recommended settings are added. The result is
written as Parquet to ``--output``, which must not exist yet: the runner never
replaces or removes an existing folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (awards, catalog, deliveries, film_counts, identity, ingest, market, planning, quality, reference_loads,
                           related, revenue, search, series, upkeep)
from marquee.session import RECOMMENDED_CONF
from marquee.streaming import award_pairs
from marquee.streaming import awards as awards_stream
from marquee.streaming import monthly as monthly_stream

JOB_MODULES = [revenue, catalog, awards, ingest, deliveries, reference_loads, upkeep, quality, market, planning, related, search, identity,
               series, film_counts, monthly_stream, awards_stream, award_pairs]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job ``<name>_job(spark, folder)`` of the plan and streaming modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and not attr.startswith("_") and fn.__module__ == module.__name__:
                found[attr.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("marquee").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.ui.enabled" and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = spark or _session()
    registry[args.job](spark, args.source).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
