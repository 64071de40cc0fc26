"""Audit trail of the rows and monetary amounts affected by each cleaning rule.

All outputs derive from one verdict (`removed_by`) per raw row, so the sixteen rules need only one
pass per table.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loanbook.functions.numbers import total
from loanbook.operators.groups import union_by_name
from loanbook.operators.reshape import explode_to_rows, make_struct
from loanbook.quality.cleaning import (
    REMOVALS,
    REPORTED_RULES,
    CleanedBook,
    nan_to_null,
    build_cleaned_columns,
)
from loanbook.quality.rules import REMOVED, apply_rules
from loanbook.schemas import LOANS, REPAYMENTS, SEQ, TABLES, Table

REMOVED_BY = "removed_by"


class Finding(NamedTuple):
    """A rule, its action and a predicate that selects the verdict rows it affected."""

    rule: str
    action: str
    applies: Column


def is_kept() -> Column:
    """Return a predicate that is true for rows not removed by any rule."""
    return F.col(REMOVED_BY).isNull()


def rule_number() -> Column:
    """Return the 1-based position of `rule` in the quality report."""
    ordered_rules = [rule for table in TABLES for rule in REPORTED_RULES[table]]
    return (
        F.array_position(F.lit(ordered_rules), F.col("rule"))
        .cast("int")
        .alias("rule_no")
    )


class AuditedBook(CleanedBook):
    """A cleaned book with an audit trail of removed and repaired rows."""

    def verdicts(self, table: Table) -> DataFrame:
        """Return all raw rows with `removed_by` set to the first matching removal rule, or null."""
        flagged_df = self.mark_copies(table, "is_copy")
        removal_rules = REMOVALS[table]
        removal_reason = F.when(F.col("is_copy"), removal_rules.duplicate)
        if table.parent:
            flagged_df = self.mark_orphans(table, flagged_df, "is_orphan")
            removal_reason = removal_reason.when(
                F.col("is_orphan"), removal_rules.orphan
            )
            removal_reason = removal_reason.when(
                F.col(table.money).isNull(), removal_rules.null_money
            )
        return flagged_df.select(*table.columns, removal_reason.alias(REMOVED_BY))

    def findings(self, table: Table) -> list[Finding]:
        """Return one `Finding` per rule, in order. Each repair uses the output of earlier ones."""
        findings = [
            Finding(r, REMOVED, F.col(REMOVED_BY) == r) for r in REMOVALS[table] if r
        ]
        repairs = self.repairs[table]
        for index, rule in enumerate(repairs):
            value = apply_rules(
                repairs[:index], rule.column, nan_to_null(table, rule.column)
            )
            findings.append(
                Finding(rule.name, rule.action, is_kept() & rule.hits(value))
            )
        return findings

    def rule_counts(self, table: Table) -> list[Column]:
        """Build aggregates over `verdicts` that count affected rows, aliased by rule name."""
        return [
            F.count_if(finding.applies).alias(finding.rule)
            for finding in self.findings(table)
        ]

    def observed(self, table: Table, observation: Observation) -> DataFrame:
        """Return the clean table, collecting `rule_counts` in `observation` as it is written.

        Write the result without further transformations. Spark counts final-stage tasks exactly
        once even if they are retried, but does not guarantee this for tasks before a shuffle.
        """
        retained_df = (
            self.verdicts(table)
            .observe(observation, *self.rule_counts(table))
            .filter(is_kept())
        )
        return retained_df.select(
            build_cleaned_columns(table, self.repairs[table], table.columns)
        )

    def touched(self, table: Table) -> DataFrame:
        """Return the `verdicts` rows affected by at least one rule."""
        return self.verdicts(table).filter(
            reduce(or_, (f.applies for f in self.findings(table)))
        )


def quality_report(book: AuditedBook) -> DataFrame:
    """Count the rows affected by each of the sixteen rules, in rule order, including zeros."""
    return build_quality_report(
        {t: book.verdicts(t).agg(*book.rule_counts(t)) for t in TABLES}
    )


def build_quality_report(counts_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Build the quality report by unpivoting each table's single row of `rule_counts`."""

    def unpivot_counts(table: Table) -> Column:
        return explode_to_rows(
            {
                "table": table.name,
                "rule": rule,
                "rows_affected": F.col(rule).cast("bigint"),
            }
            for rule in REPORTED_RULES[table]
        )

    return (
        union_by_name(
            counts_df.select(unpivot_counts(table))
            for table, counts_df in counts_by_table.items()
        )
        .select(rule_number(), "*", F.lit("").alias("detail"))
        .repartition(1)
        .sortWithinPartitions("rule_no")
    )


def row_log(book: AuditedBook, table: Table, verdicts: DataFrame) -> DataFrame:
    """Return one audit entry per `verdicts` row and matching rule. Removed rows appear once."""
    rule_matches = [
        F.when(finding.applies, make_struct(rule=finding.rule, action=finding.action))
        for finding in book.findings(table)
    ]
    return verdicts.select(
        F.lit(table.name).alias("table_name"),
        SEQ,
        F.col(table.key).alias("record_id"),
        F.inline(F.array(*rule_matches)),
    ).filter(F.col("rule").isNotNull())


def removed_rows(verdicts: DataFrame) -> DataFrame:
    """Return rows removed by cleaning, with their original values and the `rule` responsible."""
    return verdicts.filter(~is_kept()).withColumnRenamed(REMOVED_BY, "rule")


def build_reconciliation(book: AuditedBook) -> DataFrame:
    """Reconcile raw and clean amounts: raw - duplicate - orphan + sign_fix = clean."""

    def reconcile_table(table: Table) -> DataFrame:
        raw_amount = F.col(table.money)
        clean_amount = book.clean_value(table, table.money)
        removal_rules = REMOVALS[table]._asdict()
        stages = {
            "raw": (F.lit(True), raw_amount),
            **{
                stage: (F.col(REMOVED_BY) == rule, raw_amount)
                for stage, rule in removal_rules.items()
            },
            "sign_fix": (
                is_kept() & (clean_amount != raw_amount),
                clean_amount - raw_amount,
            ),
            "clean": (is_kept(), clean_amount),
        }
        stage_totals = [
            {
                "table_name": table.name,
                "stage": stage,
                "row_count": F.count_if(condition),
                "amount": total(amount, where=condition).cast("double"),
            }
            for stage, (condition, amount) in stages.items()
        ]
        return book.verdicts(table).agg(explode_to_rows(stage_totals))

    return union_by_name(reconcile_table(table) for table in (LOANS, REPAYMENTS))
