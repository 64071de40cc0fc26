"""Quality checks beyond the sixteen cleaning rules: labels, month-end snapshots and feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Extracts
from loanbook.functions.dates import get_delivery_date, parse_day
from loanbook.functions.risk import CLOSED, WRITTEN_OFF, is_active
from loanbook.functions.text import fold_ascii
from loanbook.operators.groups import keep_first, union_by_name
from loanbook.quality.cleaning import clean_snapshots
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS

LABEL_COLUMNS = {
    CUSTOMERS: ["segment", "state"],
    LOANS: ["loan_type", "loan_status"],
    REPAYMENTS: ["payment_method"],
}


def find_label_variants(raw: Extracts) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or surrounding spaces."""
    label_counts = (
        union_by_name(
            raw[t].unpivot([], names, "column_name", "label")
            for t, names in LABEL_COLUMNS.items()
        )
        .dropna()
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", fold_ascii(F.col("label")))
    )
    group_keys = ["column_name", "folded"]
    most_frequent = keep_first(
        label_counts, group_keys, [F.desc("row_count"), "label"]
    ).withColumnsRenamed({"label": "usual_label", "row_count": "usual_row_count"})
    is_variant = F.col("label") != F.col("usual_label")
    return (
        label_counts.join(most_frequent, group_keys).filter(is_variant).drop("folded")
    )


def snapshot_anomalies(snapshots: DataFrame) -> DataFrame:
    """Compare each loan's consecutive month-end snapshots and return one row per failed check."""
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    current = F.struct("month", "snapshot_date", "days_past_due", "loan_status")
    previous = F.col("before")
    elapsed_days = F.datediff("snapshot_date", "before.snapshot_date")
    checks = {
        "months_missing": F.col("month") - previous.month > 1,
        "aged_too_fast": F.col("days_past_due") - previous.days_past_due > elapsed_days,
        "reopened": previous.loan_status.isin(CLOSED, WRITTEN_OFF) & is_active(),
    }
    anomalies = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        clean_snapshots(snapshots)
        .withColumn("before", F.lag(current).over(loan_window))
        .select(
            "loan_id",
            "snapshot_date",
            F.explode(anomalies).alias("anomaly"),
            previous.snapshot_date.alias("previous_date"),
            previous.days_past_due.alias("previous_dpd"),
            "days_past_due",
        )
        .filter(F.col("anomaly").isNotNull())
    )


def feed_health(updates: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute message counts, duplicate counts and lateness per feed and delivery date."""
    return union_by_name(
        [
            _compute_delivery_metrics(
                "loan_updates", updates, F.col("changed_at").cast("date")
            ),
            _compute_delivery_metrics(
                "repayment_feed", payments, parse_day(F.col("payment_date"))
            ),
        ]
    )


def _compute_delivery_metrics(
    feed_name: str, feed: DataFrame, event_date: Column
) -> DataFrame:
    delay = F.datediff(get_delivery_date(), event_date)
    return (
        feed.groupBy(
            "message_id",
            get_delivery_date().alias("delivery_date"),
            delay.alias("delay"),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(F.lit(feed_name).alias("feed"), "delivery_date")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(F.col("delay") > 0).alias("late_messages"),
            F.greatest(F.max("delay"), F.lit(0)).alias("longest_delay_days"),
        )
    )
