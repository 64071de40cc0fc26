"""Maintain the full book from both feeds, so payments are added and removed with their loans.

Daily metrics are stored as day-over-day deltas. Each batch computes the affected loans'
contribution to those deltas before and after the batch, and stores the difference. Late-arriving
messages therefore correct earlier days without reprocessing any other loans.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import StoredBook
from loanbook.functions.dates import get_delivery_date
from loanbook.functions.numbers import as_double, null_to_zero, percent
from loanbook.incremental.loans import LoanTable, build_accepted_events
from loanbook.incremental.maintained import TOTALS, deduplicate_messages, update_totals
from loanbook.jobs.exports import write_stakeholder_report
from loanbook.operators.groups import keep_first, union_by_name
from loanbook.operators.joins import ParentChildJoin, filter_by_keys
from loanbook.operators.reshape import explode_to_rows
from loanbook.quality.cleaning import PAYMENT_RULES, build_cleaned_columns
from loanbook.schemas import (
    CUSTOMERS,
    LOAN_UPDATES,
    LOANS,
    REPAYMENT_FEED,
    REPAYMENTS,
    SEQ,
)
from loanbook.sources.scratch import stash

KEY = REPAYMENTS.key


def union_feeds(updates: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the `IncrementalBook` feed, whose daily deliveries hold both updates and payments."""
    return union_by_name([updates.withColumn("is_change", F.lit(True)), payments])


class IncrementalBook(LoanTable):
    """Current loans, all transactions (including those with no matching loan), and daily totals.

    `claims` holds feed messages whose transaction id is not in the extract. `flows` holds payment
    totals per loan and delivery day, and `events` holds loan changes. Extract rows have a null day.
    """

    lookups = {
        **LoanTable.lookups,
        **dict.fromkeys(["events", "flows"], "loan_id"),
        **dict.fromkeys(["extract", "claims"], KEY),
    }

    def start(self) -> None:
        super().start()
        initial_columns = {"day": F.lit(None).cast("date"), "sign": F.lit(1)}
        deduplicated = self.book.first_rows(REPAYMENTS).select(*REPAYMENTS.fields)
        extract = self.store.replace("extract", deduplicated)
        loans = self.store.read("loans")
        flows = self.store.replace(
            "flows", _aggregate_payment_flows(extract.withColumns(initial_columns))
        )
        events = self.store.replace(
            "events", _build_loan_events(loans.withColumns(initial_columns))
        )
        update_totals(
            self.store, ["day"], _compute_daily_deltas(union_by_name([events, flows]))
        )
        self.store.replace(
            "customer_rows", self.book.select(CUSTOMERS, *CUSTOMERS.fields)
        )

    def apply(self, messages: DataFrame) -> None:
        validated = self.screen(messages.filter("is_change").select(LOAN_UPDATES.names))
        self.merge_screened(validated)
        accepted = build_accepted_events(validated, ["principal_amount", "sent_at"])
        payments = messages.filter(F.col("is_change").isNull()).select(
            REPAYMENT_FEED.names
        )
        events = _build_loan_events(_with_delivery_date(accepted))
        flows = stash(self._claim(_with_delivery_date(payments)))
        incoming = union_by_name([events, flows])
        existing = stash(
            union_by_name(
                self.store.lookup(name, incoming) for name in ("events", "flows")
            )
        )
        days = _with_delivery_date(messages).select("day").distinct()
        update_totals(
            self.store,
            ["day"],
            union_by_name(
                [_compute_daily_deltas(union_by_name([existing, incoming])), days]
            ),
            _compute_daily_deltas(existing),
        )
        self.store.append("events", events)
        self.store.append("flows", flows)

    def result(self) -> DataFrame:
        """Return the book's counts, totals and recovery rate as of each delivery."""
        deltas = self.store.read(TOTALS)
        cumulative_window = Window.orderBy("day")
        running_totals = {
            name: null_to_zero(F.sum(name).over(cumulative_window))
            for name in deltas.drop("day").columns
        }
        return (
            deltas.withColumns(running_totals)
            .dropna(subset="day")
            .select(
                F.col("day").alias("delivery_date"),
                "loans",
                as_double("total_principal"),
                "repayments",
                as_double("total_repaid"),
                "waiting_payments",
                percent(F.col("total_repaid"), F.col("total_principal")).alias(
                    "recovery_rate_pct"
                ),
            )
        )

    def ledger(self) -> DataFrame:
        """Return the clean payments for loans currently in the book."""
        booked = self._candidates().filter(F.col("reason").isNull())
        return booked.select(
            build_cleaned_columns(REPAYMENTS, PAYMENT_RULES, REPAYMENTS.fields)
        )

    def unbooked(self) -> DataFrame:
        """Return the raw payments that were dropped or are awaiting their loan, with the `reason`."""
        return self._candidates().dropna(subset="reason")

    def publish(self, report_folder: str) -> None:
        """Register the three tables as `global_temp` views and write the stakeholder report.

        No data is copied, and the report reads repaid amounts from the stored per-loan totals.
        """
        customers, loans = self.store.read("customer_rows"), super().result()
        for table, df in (
            (CUSTOMERS, customers),
            (LOANS, loans),
            (REPAYMENTS, self.ledger()),
        ):
            df.createOrReplaceGlobalTempView(table.name)
        repayment_totals = self.store.read("flows").withColumnRenamed(
            "day", "payment_date"
        )
        book = StoredBook(
            customers, loans.withColumn(SEQ, F.xxhash64("loan_id")), repayment_totals
        )
        write_stakeholder_report(book, report_folder)

    def _claim(self, payments: DataFrame) -> DataFrame:
        """Append unseen messages for ids not in the extract to `claims`. Return the flow deltas."""
        extract_ids = self.store.lookup("extract", payments).select(KEY)
        incoming = filter_by_keys(
            deduplicate_messages(payments), extract_ids, "left_anti"
        )
        existing = payments.limit(0)
        if "claims" in self.store:
            existing = stash(self.store.lookup("claims", payments))
        appended = self.store.append(
            "claims", incoming.join(existing, "message_id", "left_anti")
        )
        retractions = _build_claim_changelog(existing).withColumn(
            "sign", -F.col("sign")
        )
        return _aggregate_payment_flows(
            union_by_name(
                [
                    _build_claim_changelog(union_by_name([existing, appended])),
                    retractions,
                ]
            )
        )

    def _candidates(self) -> DataFrame:
        extract, loans = self.store.read("extract"), super().result()
        deduplicated_claims = keep_first(
            self.store.read("claims"), [KEY], ["message_id"]
        )
        payments = extract.union(deduplicated_claims.select(extract.columns))
        loan_join = ParentChildJoin("loan_id", extract, loans, spread_by=[KEY])
        joined = loan_join.join(
            payments, loans.select("loan_id", F.lit(True).alias("has_loan")), "left"
        )
        reason = F.when(F.col("amount_paid").isNull(), "null_amount_paid").when(
            F.col("has_loan").isNull(), "waiting_for_loan"
        )
        return joined.select(*extract.columns, reason.alias("reason"))


def _with_delivery_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("day", get_delivery_date())


def _build_loan_events(loans: DataFrame) -> DataFrame:
    """Pack each change into an `event` struct, ordered so that `max` returns a loan's latest."""
    event = F.struct("changed_at", "message_id", "is_deleted", "principal_amount")
    return loans.select("loan_id", "day", event.alias("event"))


def _build_claim_changelog(claims: DataFrame) -> DataFrame:
    """Emit `sign` 1 on the day a claim has its transaction's lowest message id, -1 when superseded."""
    transaction_window = Window.partitionBy(KEY).orderBy("day")
    signed_entries = explode_to_rows(
        [{"day": F.col("day"), "sign": 1}, {"day": F.col("until"), "sign": -1}]
    )
    return (
        keep_first(claims, [KEY, "day"], ["message_id"])
        .withColumn(
            "leads", F.col("message_id") == F.min("message_id").over(transaction_window)
        )
        .filter("leads")
        .withColumn("until", F.lead("day").over(transaction_window))
        .select("loan_id", "amount_paid", signed_entries)
        .dropna(subset="day")
    )


def _aggregate_payment_flows(signed_payments: DataFrame) -> DataFrame:
    net_amount = F.sum(F.abs("amount_paid") * F.col("sign")).cast("decimal(38,2)")
    grouped = signed_payments.dropna(subset="amount_paid").groupBy("loan_id", "day")
    return grouped.agg(F.sum("sign").alias("payments"), net_amount.alias("amount_paid"))


def _compute_daily_deltas(history: DataFrame) -> DataFrame:
    """Compute each loan's daily metric deltas from its full history of events and flows."""
    loan_window = Window.partitionBy("loan_id").orderBy("day")
    loan_exists = ~F.col("event.is_deleted")
    metrics = {
        "loans": F.when(loan_exists, 1),
        "total_principal": F.when(loan_exists, F.col("event.principal_amount")),
        "repayments": F.when(loan_exists, F.col("payments")),
        "total_repaid": F.when(loan_exists, F.col("amount_paid")),
        "waiting_payments": F.when(loan_exists, 0).otherwise(F.col("payments")),
    }
    aggregations = {"event": F.max, "payments": F.sum, "amount_paid": F.sum}
    return (
        history.groupBy("loan_id", "day")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .withColumns(
            {
                name: agg_func(name).over(loan_window)
                for name, agg_func in aggregations.items()
            }
        )
        .withColumns(
            {
                name: null_to_zero(metric)
                - null_to_zero(F.lag(metric).over(loan_window))
                for name, metric in metrics.items()
            }
        )
        .select("day", *metrics)
    )
