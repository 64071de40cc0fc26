"""A resumable job that runs the clean, publish and report stages.

A journal in the output folder tracks the completed stages and their input version. Each stage is
marked incomplete before it writes anything, so partial output is never treated as complete.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import StageNotReadyError
from loanbook.jobs import clean, exports, publish
from loanbook.quality.audit import AuditedBook
from loanbook.schemas import TABLES
from loanbook.sources.files import Journal
from loanbook.sources.raw_files import RawFiles
from loanbook.sources.scratch import stash_scope
from loanbook.sources.tables import read_book

log = logging.getLogger(__name__)

STAGES = ("clean", "publish", "report")


class RefreshJob:
    """Job that reads `source` and writes the `clean`, `tables` and `report` subfolders of `folder`.

    The clean book is passed between stages as Parquet, in the `book` subfolder.
    """

    def __init__(self, source: RawFiles, folder: str):
        self.source = source
        self.spark = source.spark
        self.clean_folder = f"{folder}/clean"
        self.book_folder = f"{folder}/book"
        self.table_folder = f"{folder}/tables"
        self.report_folder = f"{folder}/report"
        self.journal_folder = f"{folder}/journal"

    def run(self, only: str | None = None) -> list[str]:
        """Run the pending stages for this input, or just the stage `only`. Return the stages run."""
        if only and only not in STAGES:
            raise ValueError(
                f"there is no stage {only!r}; choose from {', '.join(STAGES)}"
            )
        self.source.check()
        journal = Journal(self.spark, self.journal_folder)
        version = self.source.version()
        latest_entry = journal.latest()
        completed = latest_entry["done"] if latest_entry.get("input") == version else []
        pending = (
            [only] if only else [stage for stage in STAGES if stage not in completed]
        )
        if "clean" not in [*completed, *pending]:
            raise StageNotReadyError(
                f"the clean stage must finish for this input before {only}"
            )
        if "publish" in completed:
            publish.register_tables(self.spark, self.table_folder)

        actions = dict(zip(STAGES, (self._clean, self._publish, self._report)))
        for stage in pending:
            log.info("starting stage %s for input %s", stage, version)
            # Downstream stages read the clean stage's output, so rerunning it invalidates them.
            completed = (
                []
                if stage == "clean"
                else [other for other in completed if other != stage]
            )
            journal.append({"input": version, "done": completed})
            with stash_scope(self.spark):
                actions[stage]()
            completed.append(stage)
            journal.append({"input": version, "done": completed})
        log.info("finished stages for input %s: %s", version, ", ".join(completed))
        return pending

    def summary(self) -> DataFrame:
        """Summarize the outputs in one row. Raise `StageNotReadyError` if any stage is incomplete."""
        completed = Journal(self.spark, self.journal_folder).latest().get("done", [])
        if pending := [stage for stage in STAGES if stage not in completed]:
            raise StageNotReadyError(
                f"these stages have not finished: {', '.join(pending)}"
            )
        quality_report = clean.read_quality_report(self.spark, self.clean_folder)
        report = exports.read_stakeholder_report(self.spark, self.report_folder)
        metrics = {
            **{
                table.name: self.spark.table(table.name).agg(F.count("*"))
                for table in TABLES
            },
            "rule_hits": quality_report.agg(F.sum("rows_affected")),
            "report_rows": report.agg(F.count("*")),
        }
        return exports.read_headline(self.spark, self.report_folder).select(
            *(metric.scalar().alias(name) for name, metric in metrics.items()), "*"
        )

    def _clean(self) -> None:
        clean.write_clean_book(
            AuditedBook(self.source.read()), self.clean_folder, self.book_folder
        )

    def _publish(self) -> None:
        publish.publish_tables(
            read_book(self.spark, self.book_folder), self.table_folder
        )

    def _report(self) -> None:
        book = read_book(self.spark, self.book_folder)
        exports.write_stakeholder_report(book, self.report_folder)
