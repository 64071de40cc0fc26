"""DuckDB SQL equivalents of the `views` plans."""

from loanbook.plans.analysis_sql import DERIVE_LOAN_STATUS
from loanbook.plans.book_sql import (
    ACTIVE,
    OVERDUE,
    money,
    month,
    with_book_ctes,
    pct,
    round_quotient,
)
from loanbook.plans.reporting_sql import (
    AVG_DPD,
    KPIS,
    RECOVERY_RATE,
    bucket_summary_sql,
    delinquency_rate_sql,
)
from loanbook.schemas import REPAYMENTS

_BASE_LOAN_COLUMNS = "ingest_seq, loan_id, customer_id, principal_amount"
_LOAN_STATUS_COLUMNS = f"{_BASE_LOAN_COLUMNS}, loan_status, days_past_due"
_KPI_SUBQUERY = f"(SELECT {KPIS} FROM facts)"

ACTIVE_LOANS = with_book_ctes(f"SELECT {_LOAN_STATUS_COLUMNS} FROM active")
SEVERELY_DELINQUENT = with_book_ctes(
    f"SELECT {_LOAN_STATUS_COLUMNS} FROM active WHERE days_past_due > 90"
)
LOAN_BUCKETS = with_book_ctes(f"SELECT {_LOAN_STATUS_COLUMNS}, dpd_bucket FROM active")

ARREARS_START_DATES = f"""
    SELECT ingest_seq, loan_id, days_past_due, overdue_since FROM ({DERIVE_LOAN_STATUS})
    WHERE {OVERDUE}
"""

LOANS_WITH_CUSTOMER = with_book_ctes(
    f"SELECT {_BASE_LOAN_COLUMNS}, segment, state FROM facts"
)

RAW_LOANS_WITH_CUSTOMER = with_book_ctes("""
    SELECT l.ingest_seq, loan_id, l.customer_id, principal_amount, segment, state
    FROM loans_raw l LEFT JOIN customers c ON c.customer_id = l.customer_id
""")

LOAN_ID_CROSSWALK = with_book_ctes("""
    SELECT ingest_seq, loan_id, printf('LN%06d', row_number() OVER (ORDER BY ingest_seq)) AS new_id
    FROM loans
""")

PAYMENTS_WITH_MONTH = with_book_ctes(f"""
    SELECT ingest_seq, transaction_id, payment_date, {month("payment_date")} AS month
    FROM repayments
""")

ALL_PAYMENT_ROWS = """
    FROM repayments_raw
    UNION ALL
    SELECT (SELECT coalesce(max(ingest_seq), 0) FROM repayments_raw)
            + row_number() OVER (ORDER BY message_id),
        * EXCLUDE (message_id, sent_at)
    FROM repayment_feed
"""

SELECTED_CUSTOMERS = with_book_ctes("FROM customers")
SELECTED_PAYMENTS = with_book_ctes(f"SELECT {', '.join(REPAYMENTS.columns)} FROM paid")
SELECTED_BUCKETS = with_book_ctes(bucket_summary_sql("active"))
SELECTED_KPIS = with_book_ctes(f"SELECT {KPIS} FROM facts")

HEADLINE_LABELS = with_book_ctes(f"SELECT COLUMNS('_label$') FROM {_KPI_SUBQUERY}")
ACTIVE_EXPOSURE = with_book_ctes(f"SELECT active_exposure FROM {_KPI_SUBQUERY}")
DELINQUENCY_RATE = with_book_ctes(f"SELECT delinquency_rate_pct FROM {_KPI_SUBQUERY}")
RECOVERY_OVERALL = with_book_ctes(f"SELECT recovery_rate_pct FROM {_KPI_SUBQUERY}")
AVG_DPD_OVERALL = with_book_ctes(f"SELECT avg_dpd FROM {_KPI_SUBQUERY}")

RECOVERY_BY_LOAN_TYPE = f"""
    SELECT loan_type, recovery_rate_pct FROM ({RECOVERY_RATE}) WHERE scope = 'loan_type'
"""

AVG_DPD_BY_LOAN_TYPE = (
    f"SELECT * EXCLUDE (scope) FROM ({AVG_DPD}) WHERE scope = 'loan_type'"
)

EXPOSURE_BY_STATE = with_book_ctes(f"""
    SELECT state, count(loan_id) AS loan_count, {money("principal_amount")} AS total_exposure,
        avg(principal_amount)::DOUBLE AS avg_loan_size
    FROM active GROUP BY state
""")

EXPOSURE_SHARES = with_book_ctes(f"""
    SELECT segment, {money("principal_amount")} AS exposure,
        {pct("sum(principal_amount)", "sum(sum(principal_amount)) OVER ()")} AS share_pct
    FROM active GROUP BY segment
""")

OVERDUE_LOANS_BY_TYPE = with_book_ctes(f"""
    SELECT loan_type, count(*) FILTER ({OVERDUE}) AS delinquent_loans FROM active GROUP BY loan_type
""")

PORTFOLIO_AT_RISK = with_book_ctes(f"""
    SELECT segment,
        {pct(money("principal_amount", "days_past_due > 30"), "sum(principal_amount)")}
            AS at_risk_pct
    FROM active GROUP BY segment
""")

DELINQUENCY_BY_STATE = with_book_ctes(delinquency_rate_sql("state"))

STATUSES_BY_AGE = with_book_ctes("""
    SELECT row_number() OVER (
        ORDER BY min(disbursement_date) NULLS FIRST, loan_status NULLS FIRST
    )::INT AS position, loan_status, count(*) AS loans
    FROM loans GROUP BY loan_status
""")

LARGEST_BORROWERS = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY sum(principal_amount) DESC, customer_id)::INT AS position,
        customer_id, {money("principal_amount")} AS exposure
    FROM active GROUP BY customer_id QUALIFY position <= 10
""")

LENDING_BY_MONTH = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY month NULLS FIRST)::INT AS position, *
    FROM (
        SELECT {month("disbursement_date")} AS month, count(*) AS loans,
            count(*) FILTER ({ACTIVE}) AS active_loans
        FROM loans GROUP BY 1
    )
""")

REPAID_PER_LOAN = with_book_ctes("""
    SELECT loan_id, payments, repaid::DOUBLE AS total_repaid, last_payment_date
    FROM facts WHERE payments > 0
""")

LOANS_BY_PAYMENT_METHOD = with_book_ctes(
    "SELECT payment_method, count(DISTINCT loan_id) AS loans FROM repayments GROUP BY 1"
)

MEAN_PAYMENT_BY_METHOD = with_book_ctes(f"""
    SELECT payment_method,
        ({round_quotient("sum(amount_paid) * 100", "count(*) * 100", 2)})::DOUBLE AS mean_payment
    FROM repayments GROUP BY payment_method
""")


def _delinquency_section_sql(dimension: str) -> str:
    return f"""
        SELECT 'delinquency_by_{dimension}' AS report_section, *
        FROM ({delinquency_rate_sql(dimension)})"""


SEGMENT_SECTION = with_book_ctes(_delinquency_section_sql("segment"))
DELINQUENCY_DIGEST = with_book_ctes(
    f"{_delinquency_section_sql('segment')} UNION ALL BY NAME {_delinquency_section_sql('state')}"
)

EXPORT_LOANS = with_book_ctes("FROM loans")
PUBLISH_LOANS = with_book_ctes("FROM loans")
