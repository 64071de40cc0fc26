"""Tables derived from each loan's full change history rather than just its latest state.

The inputs are *events*: a loan's row in the extract plus its accepted update messages.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import date_literal
from loanbook.functions.numbers import percent, safe_divide, total
from loanbook.functions.risk import is_active, is_overdue, is_severely_delinquent
from loanbook.incremental.loans import (
    build_accepted_events,
    get_customer_ids,
    latest_first_order,
    build_initial_events,
    validate_updates,
)
from loanbook.incremental.maintained import IncrementalTable
from loanbook.operators.groups import keep_first, union_by_name
from loanbook.operators.ordering import split_hot_groups, with_preceding_aggregates
from loanbook.operators.reshape import single_row_df, make_struct
from loanbook.operators.skew import HotKeys, find_hot_keys
from loanbook.session import run_concurrently
from loanbook.sources.scratch import stash

KPI_COLUMNS = ("principal_amount", "days_past_due", "loan_status")
TRACKED_COLUMNS = ("principal_amount", "interest_rate", "days_past_due", "loan_status")
EVENT_ORDER = ["changed_at", "message_id"]


def loan_versions(events: DataFrame, hot: HotKeys) -> DataFrame:
    """Build the SCD Type 2 history of each loan's tracked columns.

    A change to those columns closes one version and opens the next. A delete only closes one, and
    a re-insert only opens one. If a loan's events share a timestamp, only the last is used.
    """
    state = F.when(~F.col("is_deleted"), F.struct(*TRACKED_COLUMNS))
    deduplicated = keep_first(events, ["loan_id", "changed_at"], latest_first_order())
    states = split_hot_groups(
        deduplicated.select("loan_id", *EVENT_ORDER, state.alias("state")),
        hot,
        EVENT_ORDER,
    )
    current_state = F.col("state")
    previous_state = F.col("previous.state")
    states = with_preceding_aggregates(
        states, ["loan_id"], EVENT_ORDER, lasts={"previous": F.struct(current_state)}
    )
    changes = with_preceding_aggregates(
        states.filter(~current_state.eqNullSafe(previous_state)),
        ["loan_id"],
        EVENT_ORDER,
        sums={"opened": current_state.isNotNull().cast("int")},
    )
    boundaries = F.array(
        F.when(
            previous_state.isNotNull(),
            make_struct(version_no=F.col("opened"), opens=False),
        ),
        F.when(
            current_state.isNotNull(),
            make_struct(version_no=F.col("opened") + 1, opens=True),
        ),
    )

    def first_where(condition: Column, name: str) -> Column:
        return F.first(F.when(condition, F.col(name)), ignorenulls=True)

    opens_version = F.col("opens")
    return (
        changes.select("loan_id", "changed_at", "state.*", F.inline(boundaries))
        .filter(opens_version.isNotNull())
        .groupBy("loan_id", F.col("version_no").cast("int").alias("version_no"))
        .agg(
            first_where(opens_version, "changed_at").alias("valid_from"),
            first_where(~opens_version, "changed_at").alias("valid_to"),
            F.every(opens_version).alias("is_current"),
            *(first_where(opens_version, name).alias(name) for name in TRACKED_COLUMNS),
        )
    )


def severity_alerts(events: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the messages that transition a loan into severe delinquency."""
    loan_exists = ~F.col("is_deleted")
    is_severe = (loan_exists & is_severely_delinquent()).eqNullSafe(True)
    state = make_struct(
        severe=is_severe, dpd=F.when(loan_exists, F.col("days_past_due"))
    )
    split_events = split_hot_groups(events, hot, EVENT_ORDER)
    became_severe = is_severe & ~F.col("previous.severe").eqNullSafe(True)
    return (
        with_preceding_aggregates(
            split_events, ["loan_id"], EVENT_ORDER, lasts={"previous": state}
        )
        .filter(became_severe & F.col("message_id").isNotNull())
        .select(
            "message_id",
            "loan_id",
            "changed_at",
            F.col("previous.dpd").alias("previous_dpd"),
            "days_past_due",
            "principal_amount",
        )
    )


def daily_kpis(
    book: Book, updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute end-of-day KPIs for active loans over an inclusive date range.

    A loan's last event of a day is valid until its next event. Loans are aggregated per validity
    interval before the intervals are exploded into days, so the book is read once, not once per day.
    """
    num_days = (last_day - first_day).days + 1
    start_date = date_literal(first_day)
    validated = validate_updates(updates, get_customer_ids(book))
    events = union_by_name(
        [
            build_initial_events(book, KPI_COLUMNS),
            build_accepted_events(validated, KPI_COLUMNS),
        ]
    )
    day_offset = F.greatest(
        F.datediff(F.col("changed_at").cast("date"), start_date), F.lit(0)
    )
    dated_events = events.withColumn("day", day_offset).filter(F.col("day") < num_days)
    next_event_day = F.lead("day", default=num_days).over(
        Window.partitionBy("loan_id").orderBy("day")
    )
    interval_totals = (
        keep_first(dated_events, ["loan_id", "day"], latest_first_order())
        .withColumn("until", next_event_day)
        .filter(is_active() & ~F.col("is_deleted"))
        .groupBy("day", "until")
        .agg(
            F.count("*").alias("loans"),
            F.sum("principal_amount").alias("exposure"),
            F.count_if(is_overdue()).alias("overdue"),
            F.sum("days_past_due").alias("dpd_days"),
            F.count("days_past_due").alias("dpd_known"),
        )
        .withColumn("day", F.explode(F.sequence("day", F.col("until") - 1)))
    )
    date_spine = single_row_df(
        book.spark, F.explode(F.sequence(F.lit(0), F.lit(num_days - 1))).alias("day")
    )
    return (
        union_by_name([interval_totals, date_spine])
        .groupBy(F.date_add(start_date, "day").alias("as_of_date"))
        .agg(
            total("loans").alias("active_loans"),
            total("exposure").cast("double").alias("active_exposure"),
            total("overdue").alias("delinquent_loans"),
            percent(total("overdue"), F.greatest(total("loans"), F.lit(1))).alias(
                "delinquency_rate_pct"
            ),
            safe_divide(total("dpd_days"), total("dpd_known")).alias("avg_dpd"),
        )
    )


class TimelineTable(IncrementalTable):
    """Base table that stores every event and recomputes the rows of each loan a batch affects.

    This lets late-arriving messages correct or retract rows that are already stored.
    """

    name: str
    key: list[str]
    columns: Sequence[str]

    def __init__(self, book: Book, folder: str):
        self.book = book
        self.lookups = {
            "events": "loan_id",
            self.name: "loan_id",
            "customers": "customer_id",
        }
        super().__init__(book.spark, folder)

    @staticmethod
    @abstractmethod
    def derive(events: DataFrame, hot: HotKeys) -> DataFrame:
        """Compute the result rows for a set of loans from their full event history."""

    def opening_rows(self, events: DataFrame) -> DataFrame:
        """Return the result of `derive` for the extract alone, avoiding its shuffles. Empty by default."""
        return self.derive(events.limit(0), HotKeys(["loan_id"], {}))

    def start(self) -> None:
        events, _ = run_concurrently(
            self.spark,
            lambda: self.store.replace(
                "events", build_initial_events(self.book, self.columns)
            ),
            lambda: self.store.replace("customers", get_customer_ids(self.book)),
        )
        self.store.replace(self.name, self.opening_rows(events))

    def apply(self, messages: DataFrame) -> None:
        validated = validate_updates(messages, self.store.lookup("customers", messages))
        new_events = self.store.append(
            "events", build_accepted_events(validated, self.columns)
        )
        events = stash(self.store.lookup("events", new_events))
        recomputed = self.derive(events, find_hot_keys(events, "loan_id"))
        self.store.upsert(
            self.name,
            self.key,
            recomputed,
            instead_of=self.store.lookup(self.name, new_events),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.name)


class VersionHistory(TimelineTable):
    """Incrementally maintained table of `loan_versions`."""

    name = "versions"
    key = ["loan_id", "version_no"]
    columns = TRACKED_COLUMNS
    derive = staticmethod(loan_versions)

    def opening_rows(self, events: DataFrame) -> DataFrame:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        return events.select(
            "loan_id",
            F.lit(1).alias("version_no"),
            null_timestamp.alias("valid_from"),
            null_timestamp.alias("valid_to"),
            F.lit(True).alias("is_current"),
            *TRACKED_COLUMNS,
        )


class DelinquencyAlerts(TimelineTable):
    """Incrementally maintained table of `severity_alerts`. Replaying a message is idempotent."""

    name = "alerts"
    key = ["message_id"]
    columns = KPI_COLUMNS
    derive = staticmethod(severity_alerts)
