"""DuckDB SQL equivalents of the `rule_trials` plans."""

from loanbook.plans.book_sql import day, known, with_book_ctes
from loanbook.plans.cleaning_sql import NUMERIC_PROFILE
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, Table


def _rule_trial_sql(
    table: Table, value_expr: str, repair_expr: str, hit_condition: str
) -> str:
    return f"""
        SELECT ingest_seq, {table.key}, v AS before, {repair_expr} AS after, ({hit_condition}) IS TRUE AS hit
        FROM (SELECT *, {value_expr} AS v FROM {table.name}_raw)"""


FIRST_LOAN_ROWS = with_book_ctes("FROM first_loans")
LOANS_WITH_KNOWN_CUSTOMER = (
    "SELECT * FROM loans_raw SEMI JOIN customers_raw USING (customer_id)"
)
ORPHAN_PAYMENTS = with_book_ctes(
    "FROM first_repayments ANTI JOIN loans USING (loan_id)"
)
PAYMENTS_WITH_AMOUNT = "SELECT * FROM repayments_raw WHERE amount_paid IS NOT NULL"

_SCORE = known("credit_score")
IMPUTED_SCORES = _rule_trial_sql(
    CUSTOMERS, _SCORE, "coalesce(v, median(v) OVER ())", "v IS NULL"
)
CLIPPED_SCORES = _rule_trial_sql(
    CUSTOMERS,
    _SCORE,
    "CASE WHEN v < 300 THEN 300 WHEN v > 900 THEN 900 ELSE v END",
    "after <> v",
)
FLOORED_DAYS_PAST_DUE = _rule_trial_sql(
    LOANS, "days_past_due", "CASE WHEN v < 0 THEN 0 ELSE v END", "v < 0"
)
UNSIGNED_AMOUNTS = _rule_trial_sql(REPAYMENTS, "amount_paid", "abs(v)", "v < 0")
PARSED_PAYMENT_DATES = _rule_trial_sql(
    REPAYMENTS, "payment_date", day("v"), "after IS NULL"
)
CHECKED_STATUSES = _rule_trial_sql(
    LOANS,
    "loan_status",
    "v",
    "v IS NULL OR v NOT IN ('Active', 'Closed', 'Written Off')",
)

VIOLATION_COUNTS = f"""
    SELECT column_name AS name, * EXCLUDE (column_name, median_value) FROM ({NUMERIC_PROFILE})
"""

COLUMN_MEDIANS = f"""
    SELECT column_name AS name, median_value AS median FROM ({NUMERIC_PROFILE})
    WHERE median_value IS NOT NULL
"""
