"""Track whether a loan receives a payment within a week of being reported overdue.

A stream-stream range join would pair every notice for a pooled loan with every payment that week.
Instead, both feeds are unioned into one timeline and each notice is matched to the next payment
(a forward as-of join).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.risk import is_overdue
from loanbook.incremental.maintained import IncrementalTable, insert_new_messages
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import split_hot_groups, with_preceding_aggregates
from loanbook.operators.reshape import make_struct
from loanbook.operators.skew import HotKeys, find_hot_keys
from loanbook.sources.scratch import stash

FOLLOW_UP_WINDOW = "INTERVAL 168 HOURS"


def union_notices_and_payments(updates: DataFrame, payments: DataFrame) -> DataFrame:
    """Union overdue notices and payments into the event stream consumed by `OverdueFollowUp`."""
    notice_events = updates.filter(
        is_overdue() & ~F.col("is_deleted").eqNullSafe(True)
    ).select(
        F.lit(True).alias("is_notice"),
        "message_id",
        "loan_id",
        F.col("changed_at").alias("at"),
        "days_past_due",
    )
    payment_events = payments.filter(F.col("amount_paid") != 0).select(
        F.lit(False).alias("is_notice"),
        "message_id",
        "loan_id",
        F.col("sent_at").alias("at"),
        F.abs("amount_paid").alias("amount_paid"),
    )
    return union_by_name([notice_events, payment_events]).filter(
        F.col("loan_id").isNotNull()
    )


def follow_ups(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each notice with the first payment at or after it and within a week, if any."""
    event_time = F.col("at")
    # In reverse chronological order, the last payment seen is the next one in time. On timestamp
    # ties, payments sort before notices and the lowest message id sorts last.
    reverse_order = [
        F.expr("TIMESTAMP_NTZ '1970-01-01'") - event_time,
        F.col("is_notice"),
        F.bitwise_not("message_id"),
    ]
    payment = make_struct(
        payment_message_id=F.col("message_id"),
        payment_sent_at=event_time,
        amount_paid=F.col("amount_paid"),
    )
    timeline = with_preceding_aggregates(
        split_hot_groups(events, hot_keys, reverse_order),
        ["loan_id"],
        reverse_order,
        lasts={"next": F.when(~F.col("is_notice"), payment)},
    )
    is_within_window = F.col("next.payment_sent_at") <= event_time + F.expr(
        FOLLOW_UP_WINDOW
    )
    return (
        timeline.filter("is_notice")
        .withColumn("next", F.when(is_within_window, F.col("next")))
        .select(
            "message_id",
            "loan_id",
            event_time.alias("changed_at"),
            "days_past_due",
            "next.*",
        )
    )


class OverdueFollowUp(IncrementalTable):
    """One row per overdue notice, upserted as payments arrive."""

    lookups = {"events": "loan_id"}

    def apply(self, messages: DataFrame) -> None:
        new_events = insert_new_messages(
            self.store, "events", messages, ["is_notice", "message_id"]
        )
        # Notices more than a week older than the batch's earliest event cannot change.
        cutoff = new_events.agg(F.min("at") - F.expr(FOLLOW_UP_WINDOW)).scalar()
        recent_events = stash(
            self.store.lookup("events", new_events).filter(F.col("at") >= cutoff)
        )
        updated_follow_ups = follow_ups(
            recent_events, find_hot_keys(recent_events, "loan_id")
        )
        self.store.upsert("follow_ups", ["message_id"], updated_follow_ups)

    def result(self) -> DataFrame:
        return self.store.read("follow_ups")
