"""Detect payment bursts: sessions of messages for one loan sent within minutes of each other.

Spark's session windows would require a watermark and merge all of a pooled loan's messages in one
task. Instead, each batch is pre-aggregated into *slots*, tumbling windows as long as the session
gap. All messages in a slot belong to the same session, so sessions can be built by merging slots,
and a batch has at most 144 slots per loan per day. Only merged sessions are stored, so a
continuously active loan takes a single row however long its session lasts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numbers import total
from loanbook.incremental.maintained import IncrementalTable, insert_new_messages
from loanbook.sources.scratch import stash

SESSION_GAP = "10 minutes"
AMOUNT_TYPE = "decimal(38,2)"


def aggregate_slots(messages: DataFrame) -> DataFrame:
    """Aggregate messages by loan and tumbling window. The input must already be deduplicated."""
    return (
        messages.groupBy("loan_id", F.window("sent_at", SESSION_GAP))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("messages"),
            total(F.abs("amount_paid")).cast(AMOUNT_TYPE).alias("amount"),
        )
        .drop("window")
    )


def merge_sessions(slots: DataFrame) -> DataFrame:
    """Merge slots or existing sessions that overlap or are at most `SESSION_GAP` apart."""
    loan_window = Window.partitionBy("loan_id").orderBy("first_sent_at")
    preceding_window = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    session_end = F.max("last_sent_at").over(preceding_window) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    return (
        slots.withColumn("starts", F.col("first_sent_at") > session_end)
        .withColumn("burst", F.count_if("starts").over(loan_window))
        .groupBy("loan_id", "burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("messages").alias("messages"),
            F.sum("amount").alias("amount"),
        )
        .drop("burst")
    )


class PaymentBursts(IncrementalTable):
    """Payment bursts to date, including open sessions. A late message may merge two bursts."""

    lookups = {"runs": "loan_id"}

    def apply(self, messages: DataFrame) -> None:
        payments = messages.select("message_id", "loan_id", "sent_at", "amount_paid")
        new_messages = insert_new_messages(
            self.store, "messages", payments.dropna(subset="loan_id")
        )
        slots = stash(aggregate_slots(new_messages))
        recent_sessions = slots.limit(0)
        if "runs" in self.store:
            cutoff = slots.agg(
                F.min("first_sent_at") - F.expr(f"INTERVAL {SESSION_GAP}")
            ).scalar()
            recent_sessions = stash(
                self.store.lookup("runs", slots).filter(F.col("last_sent_at") >= cutoff)
            )
        sessions = merge_sessions(slots.unionByName(recent_sessions))
        self.store.upsert(
            "runs", ["loan_id", "first_sent_at"], sessions, instead_of=recent_sessions
        )

    def result(self) -> DataFrame:
        bursts = self.store.read("runs").filter(F.col("messages") > 1)
        return bursts.withColumn("total_amount", F.col("amount").cast("double")).drop(
            "amount"
        )
