"""Command-line interface. Each command runs one job, started manually or by a scheduler.

The exit code is 0 on success, 1 if the job failed, 2 for a usage error and 3 if the job ran but
a data quality check failed.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.cli.arguments import build_parser
from tillhouse.session import start_session

EXIT_DATA_FAILURE = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, starting a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    passed = args.command(spark or start_session(args.master, dict(args.conf)), args)
    return EXIT_DATA_FAILURE if passed is False else 0
