"""DuckDB SQL helpers and CTEs for the cleaned loan book, shared by the other `_sql` modules.

The queries expect each input table to be registered as a view with the same name.
"""

from loanbook.schemas import LOANS


def day(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"
    )


def known(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def month(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m')"


def pct(numerator: str, denominator: str) -> str:
    return f"((100 * ({numerator}))::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def money(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DOUBLE"


def round_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides two integers, rounding half away from zero in integer arithmetic."""
    num = f"({dividend})::HUGEINT"
    den = f"nullif(({divisor})::HUGEINT, 0)"
    unscaled = f"(2 * {10**scale} * abs({num}) + abs({den})) // (2 * abs({den}))"
    return f"(sign({num}) * sign({den}) * ({unscaled}))::DECIMAL(30, 0) * {10**-scale:.{scale}f}"


def first_row_per_key(key: str, table: str, order: str = "ingest_seq") -> str:
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


BUCKET = """CASE
    WHEN days_past_due > 90 OR days_past_due IS NULL THEN '90+ DPD'
    WHEN days_past_due > 60 THEN '61-90 DPD'
    WHEN days_past_due > 30 THEN '31-60 DPD'
    WHEN days_past_due > 0 THEN '1-30 DPD'
    ELSE '0 - Current' END"""

ACTIVE = "loan_status = 'Active'"
OVERDUE = f"{ACTIVE} AND days_past_due > 0"
LOAN_FIELDS = ", ".join(LOANS.fields)

_FLOORED_DPD = (
    "CASE WHEN days_past_due < 0 THEN 0 ELSE days_past_due END AS days_past_due"
)
_LOAN_REPAIRS = f"""
    abs({known("interest_rate")}) AS interest_rate,
    coalesce({known("tenor_months")}, (SELECT median({known("tenor_months")}) FROM kept_loans))
        AS tenor_months,
    {day("disbursement_date")} AS disbursement_date,
    {_FLOORED_DPD}"""
PAYMENT_REPAIRS = (
    f"{day('payment_date')} AS payment_date, abs(amount_paid) AS amount_paid"
)
_VALID_PAYMENT = "loan_id IN (SELECT loan_id FROM loans) AND amount_paid IS NOT NULL"

_BOOK_CTES = f"""
first_customers AS ({first_row_per_key("customer_id", "customers_raw")}),
first_loans AS ({first_row_per_key("loan_id", "loans_raw")}),
first_repayments AS ({first_row_per_key("transaction_id", "repayments_raw")}),
imputed AS (
    SELECT *, coalesce(
        {known("credit_score")}, (SELECT median({known("credit_score")}) FROM first_customers)
    ) AS score
    FROM first_customers
),
customers AS (
    SELECT ingest_seq, customer_id, segment, state,
        CASE WHEN score < 300 THEN 300 WHEN score > 900 THEN 900 ELSE score END AS credit_score,
        {day("onboarding_date")} AS onboarding_date
    FROM imputed
),
kept_loans AS (
    FROM first_loans
    WHERE customer_id IN (SELECT customer_id FROM customers_raw) AND principal_amount IS NOT NULL
),
loans AS (SELECT * REPLACE ({_LOAN_REPAIRS}) FROM kept_loans),
kept_repayments AS (FROM first_repayments WHERE {_VALID_PAYMENT}),
repayments AS (SELECT * REPLACE ({PAYMENT_REPAIRS}) FROM kept_repayments),
facts AS (
    SELECT l.*, segment, state, credit_score, onboarding_date, {BUCKET} AS dpd_bucket,
        coalesce(r.payments, 0) AS payments, coalesce(r.repaid, 0) AS repaid, last_payment_date
    FROM loans l
    JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN (
        SELECT loan_id, count(*) AS payments, sum(amount_paid) AS repaid,
            max(payment_date) AS last_payment_date
        FROM repayments GROUP BY loan_id
    ) r ON r.loan_id = l.loan_id
),
active AS (FROM facts WHERE {ACTIVE}),
paid AS (
    SELECT r.*, f.* EXCLUDE (ingest_seq, loan_id)
    FROM repayments r JOIN facts f ON f.loan_id = r.loan_id
),
buckets(position, dpd_bucket) AS (
    VALUES (1, '0 - Current'), (2, '1-30 DPD'), (3, '31-60 DPD'), (4, '61-90 DPD'), (5, '90+ DPD')
)"""

SNAPSHOT_CTES = f"""
snapshots AS (
    SELECT *, CASE WHEN {ACTIVE} THEN {BUCKET}
        WHEN loan_status IN ('Closed', 'Written Off') THEN loan_status END AS standing
    FROM (
        SELECT * REPLACE ({_FLOORED_DPD}), date_trunc('month', snapshot_date)::DATE AS period
        {first_row_per_key("loan_id, date_trunc('month', snapshot_date)", "loan_snapshots")}
    )
    WHERE loan_id IS NOT NULL
),
moves AS (
    SELECT b.loan_id, b.period, a.standing AS from_standing, b.standing AS to_standing
    FROM snapshots a JOIN snapshots b
        ON a.loan_id = b.loan_id AND a.period + INTERVAL 1 MONTH = b.period
    WHERE a.standing IS NOT NULL AND b.standing IS NOT NULL
)"""

CHANGE_FEED_CTES = f"""
events AS (
    SELECT {LOAN_FIELDS}, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS message_id, false AS gone
    FROM loans WHERE loan_id IS NOT NULL
    UNION ALL
    SELECT {LOAN_FIELDS}, changed_at, message_id, is_deleted IS TRUE
    FROM (SELECT DISTINCT * REPLACE ({_LOAN_REPAIRS}) FROM loan_updates)
    WHERE loan_id IS NOT NULL AND (is_deleted OR principal_amount IS NOT NULL
        AND customer_id IN (SELECT customer_id FROM customers_raw))
),
final_loans AS (
    FROM ({first_row_per_key("loan_id", "events", "changed_at DESC NULLS LAST, message_id DESC")})
    WHERE NOT gone
)"""

PAYMENT_FEED_CTES = f"""
streamed AS (
    SELECT * REPLACE ({PAYMENT_REPAIRS})
    FROM ({first_row_per_key("transaction_id", "repayment_feed", "message_id")})
    WHERE {_VALID_PAYMENT}
),
added AS (
    FROM streamed s ANTI JOIN repayments_raw r
        ON r.transaction_id IS NOT DISTINCT FROM s.transaction_id
)"""


def with_book_ctes(query: str, *extra_ctes: str) -> str:
    """Wrap `query` in a WITH clause that defines the cleaned tables and any `extra_ctes`."""
    return f"WITH {','.join([_BOOK_CTES, *extra_ctes])}\nSELECT * FROM ({query})"
