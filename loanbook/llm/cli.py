"""Command-line entry point for corpus jobs."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import build_session, tune_shuffle_partitions
from loanbook.sources.files import total_bytes

Job = Callable[[SparkSession, str], DataFrame]


def main(jobs: dict[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument("input", help="folder with the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(spark, total_bytes(spark, args.input))
    jobs[args.job](spark, args.input).write.parquet(args.output)
