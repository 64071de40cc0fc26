"""Clean, report on, query and incrementally update a loan book."""

import inspect
import logging
import typing
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanbook import sql
from loanbook.book import Book, Selection, SlicedBook
from loanbook.errors import LoanbookError
from loanbook.jobs.clean import clean_portfolio, read_quality_report
from loanbook.jobs.exports import read_headline, write_stakeholder_report
from loanbook.jobs.refresh import STAGES, RefreshJob
from loanbook.metrics import dashboard
from loanbook.plans.catalog import PLAN_MODULES, PLANS, get_plan_options, discover_plans
from loanbook.quality.cleaning import CleanedBook
from loanbook.quality.profile import parse_dates_strict
from loanbook.schemas import TABLES, Table, table_named
from loanbook.session import build_session, tune_shuffle_partitions
from loanbook.sources.csv_files import read_csv_book
from loanbook.sources.files import total_bytes
from loanbook.sources.raw_files import RawFiles
from loanbook.sources.store import Store
from loanbook.sources.tables import check_inputs, read_book

DEFAULT_SHOW_ROWS = 60
MAX_COLUMN_WIDTH = 48


def clean(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Clean the raw extracts into three CSV tables and a quality report."""
    extracts = _build_raw_files(spark, args).read()
    if args.strict_dates:
        for table in TABLES:
            parse_dates_strict(extracts[table], table)
    counts_df = clean_portfolio(
        extracts, args.output, approximate=args.approximate_medians
    )
    return [read_quality_report(spark, args.output), counts_df]


def refresh(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Clean, publish and report, skipping stages already completed for this input."""
    job = RefreshJob(_build_raw_files(spark, args), args.output)
    print("stages run:", ", ".join(job.run(args.stage)) or "none")
    return [] if args.stage else [job.summary()]


def report(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Write the stakeholder report."""
    lines_df = write_stakeholder_report(_load_book(spark, args), args.output)
    return [read_headline(spark, args.output), lines_df]


def show(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Show the dashboard KPIs, chart data and loans for the selected filters."""
    book = _load_book(spark, args)
    selection = _build_selection(args)
    return [
        dashboard.kpis(book, selection),
        dashboard.charts(book, selection).orderBy("chart", "label"),
        SlicedBook(book, selection).loans,
    ]


def query(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run SQL against the cleaned customers, loans and repayments tables."""
    script = Path(args.file).read_text(encoding="utf-8") if args.file else args.sql
    return sql.run_script(_load_book(spark, args), script)


def run(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """Run one of the built-in plans; `loanbook plans` lists them."""
    plan, options = PLANS[args.plan], {}
    for option in get_plan_options(plan):
        is_selection = option.annotation is Selection
        options[option.name] = (
            _build_selection(args) if is_selection else getattr(args, option.name)
        )
    check_inputs(spark, args.input)
    result = plan(spark, args.input, **options)
    if not args.save:
        return [result]
    result.write.parquet(args.save)
    return [spark.read.schema(result.schema).parquet(args.save)]


def unused(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    """List the folders that a feed's stored tables no longer reference. Nothing is deleted."""
    for path in Store(spark, args.input).unused_parts():
        print(path)
    return []


def _build_raw_files(spark: SparkSession, args: Namespace) -> RawFiles:
    return RawFiles(
        spark,
        args.input,
        args.format,
        multiline=not args.one_line_rows,
        keep_text=args.keep_text,
    )


def _load_book(spark: SparkSession, args: Namespace) -> Book:
    if not args.is_clean:
        return CleanedBook(_build_raw_files(spark, args).read())
    return (read_csv_book if args.format == "csv" else read_book)(spark, args.input)


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.segments, args.states, args.loan_types)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _print_plans() -> None:
    for module in PLAN_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name, plan in discover_plans(module).items():
            print(f"  {name:30}{_get_doc_summary(plan)}")


def day_or_month(text: str) -> date:
    """Parse yyyy-MM-dd as a date, or yyyy-MM as the first day of that month."""
    return date.fromisoformat(f"{text}-01" if text.count("-") == 1 else text)


def _add_flag(parser: ArgumentParser, name: str, text: str | None = None) -> None:
    parser.add_argument(name, action="store_true", help=text)


def _add_input_options(parser: ArgumentParser, text: str) -> None:
    parser.add_argument("input", help=text)
    parser.add_argument(
        "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="how many rows to show"
    )


def _add_extract_options(parser: ArgumentParser) -> None:
    _add_input_options(parser, "folder with the three tables")
    parser.add_argument(
        "--format", choices=("parquet", "csv"), help="by default as found"
    )
    _add_flag(
        parser,
        "--one-line-rows",
        "no CSV field holds a line break; skip the search for one",
    )
    _add_flag(
        parser, "--keep-text", "keep NA, NaN, null and empty text in CSV text columns"
    )


def _add_selection_options(parser: ArgumentParser) -> None:
    for name in ("--segments", "--states", "--loan-types"):
        parser.add_argument(name, nargs="*", help="keep only these values")


def _add_plan_options(parser: ArgumentParser, plan: Callable[..., DataFrame]) -> None:
    """Add a CLI option for each plan-specific parameter, based on its type annotation."""
    _add_input_options(parser, "folder with the input tables")
    parser.add_argument("--save", help="new folder for the whole result, as Parquet")
    for option in get_plan_options(plan):
        name = f"--{option.name.replace('_', '-')}"
        option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
        if option_type is Selection:
            _add_selection_options(parser)
        elif option_type is bool:
            _add_flag(parser, name)
        elif option.name == "output":
            parser.add_argument(name, help="folder for the plan's files and state")
        else:
            help_text = None if option.default is None else "by default %(default)s"
            converter = {date: day_or_month, Table: table_named}.get(
                option_type, option_type
            )
            parser.add_argument(
                name, type=converter, default=option.default, help=help_text
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanbook", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)
    subparsers = {}
    for command in (clean, refresh, report, show, query, run, unused):
        summary = _get_doc_summary(command)
        subparsers[command] = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparsers[command].set_defaults(command=command)
    commands.add_parser("plans", help="List the ready-made plans.")

    for command in (clean, refresh, report, show, query):
        _add_extract_options(subparsers[command])
    for command in (clean, refresh, report):
        subparsers[command].add_argument(
            "output", help="folder whose earlier outputs are replaced"
        )
    for command in (report, show, query):
        _add_flag(
            subparsers[command],
            "--is-clean",
            "the input is a stored clean book, not raw extracts",
        )
    _add_flag(
        subparsers[clean], "--approximate-medians", "fill gaps with sketched medians"
    )
    _add_flag(
        subparsers[clean],
        "--strict-dates",
        "refuse unreadable dates instead of blanking them",
    )
    subparsers[refresh].add_argument(
        "--stage", choices=STAGES, help="run only this stage"
    )
    _add_selection_options(subparsers[show])
    script_group = subparsers[query].add_mutually_exclusive_group(required=True)
    script_group.add_argument("--sql", help="one or more statements")
    script_group.add_argument("--file", help="a local file of statements")
    subparsers[unused].add_argument(
        "input", metavar="folder", help="the output of a feed's plan"
    )

    plans = subparsers[run].add_subparsers(dest="plan", metavar="plan", required=True)
    for module in PLAN_MODULES:
        for name, plan in discover_plans(module).items():
            plan_parser = plans.add_parser(
                name,
                description=inspect.getdoc(plan),
                epilog=inspect.getdoc(module).partition("\n\n")[2],
                formatter_class=RawDescriptionHelpFormatter,
            )
            _add_plan_options(plan_parser, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On an expected error, print a one-line message and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.name == "plans":
        _print_plans()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loanbook").setLevel(logging.INFO)
    spark = build_session()
    tune_shuffle_partitions(spark, total_bytes(spark, args.input))
    try:
        for result in args.command(spark, args):
            result.show(args.rows, truncate=MAX_COLUMN_WIDTH)
    except (LoanbookError, AnalysisException) as error:
        parser.exit(1, f"loanbook: {str(error).strip().splitlines()[0]}\n")
