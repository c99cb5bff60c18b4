"""Command-line entry point: ``python -m tonewatch COMMAND``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonewatch.cli.arguments import build_parser
from tonewatch.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)
    spark = spark or build_session(f"tonewatch {args.command}", dict(args.conf))
    return args.execute(spark, args) or 0
