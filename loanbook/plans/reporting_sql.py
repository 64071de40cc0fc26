"""DuckDB SQL equivalents of the `reporting` plans."""

from loanbook.plans.book_sql import (
    ACTIVE,
    LOAN_FIELDS,
    OVERDUE,
    money,
    month,
    with_book_ctes,
    pct,
    round_quotient,
)
from loanbook.plans.cleaning_sql import RULE_COUNTS
from loanbook.schemas import TABLES


def bucket_summary_sql(loans_table: str) -> str:
    return f"""
        SELECT position, dpd_bucket, count(loan_id) AS loan_count,
            {money("principal_amount")} AS total_exposure,
            coalesce(avg(principal_amount), 0)::DOUBLE AS avg_loan_size,
            {pct("count(loan_id)", "sum(count(loan_id)) OVER ()")} AS pct_of_portfolio
        FROM buckets LEFT JOIN {loans_table} USING (dpd_bucket) GROUP BY position, dpd_bucket"""


def delinquency_rate_sql(dimension: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY delinquency_rate_pct DESC NULLS LAST, {dimension})::INT
            AS position, *
        FROM (
            SELECT {dimension}, count(loan_id) AS total_loans,
                count(*) FILTER (days_past_due > 0) AS delinquent_loans,
                {pct("delinquent_loans", "total_loans")} AS delinquency_rate_pct
            FROM active WHERE {dimension} IS NOT NULL GROUP BY {dimension}
        )"""


def _overall_and_by_type_sql(measures: str, loans_table: str) -> str:
    return f"""
        SELECT 'overall' AS scope, NULL::VARCHAR AS loan_type, {measures} FROM {loans_table}
        UNION ALL
        SELECT 'loan_type', loan_type, {measures} FROM {loans_table}
        WHERE loan_type IS NOT NULL GROUP BY loan_type"""


_RECOVERY = _overall_and_by_type_sql(
    f"""{money("principal_amount")} AS total_principal, {money("repaid")} AS total_repaid,
    {pct("sum(repaid)", "sum(principal_amount)")} AS recovery_rate_pct""",
    "facts",
)
_DPD = f"""
    SELECT (row_number() OVER (ORDER BY scope DESC, avg_dpd DESC NULLS LAST, loan_type) - 1)::INT
        AS position, *
    FROM ({_overall_and_by_type_sql("avg(days_past_due) AS avg_dpd", "active")})"""

DELINQUENCY_BY_BUCKET = with_book_ctes(bucket_summary_sql("active"))
DELINQUENCY_BY_SEGMENT = with_book_ctes(delinquency_rate_sql("segment"))
RECOVERY_RATE = with_book_ctes(_RECOVERY)
AVG_DPD = with_book_ctes(_DPD)

MONTHLY_COLLECTIONS = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY month NULLS FIRST)::INT AS position, *
    FROM (
        SELECT {month("payment_date")} AS month, {money("amount_paid")} AS total_collected
        FROM repayments GROUP BY ALL
    )
""")

FILTER_OPTIONS = with_book_ctes("""
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position
    FROM (
        SELECT 'segment' AS dimension, segment AS value FROM customers
        UNION SELECT 'state', state FROM customers
        UNION SELECT 'loan_type', loan_type FROM loans
    )
    WHERE value IS NOT NULL
""")

_CUSTOMER_MATCHES_FILTER = """(segments IS NULL OR list_contains(segments, segment))
    AND (states IS NULL OR list_contains(states, state))"""
_LOAN_MATCHES_FILTER = f"{_CUSTOMER_MATCHES_FILTER} AND (loan_types IS NULL OR list_contains(loan_types, loan_type))"

SLICE_PORTFOLIO = with_book_ctes(f"""
    SELECT * FROM (
        SELECT filter_id, count(ingest_seq) AS customers
        FROM dashboard_filters LEFT JOIN customers ON {_CUSTOMER_MATCHES_FILTER} GROUP BY filter_id
    ) JOIN (
        SELECT filter_id, count(ingest_seq) AS loans,
            coalesce(sum(payments), 0)::BIGINT AS repayments,
            {money("principal_amount")} AS total_principal, {money("repaid")} AS total_paid
        FROM dashboard_filters LEFT JOIN facts ON {_LOAN_MATCHES_FILTER} GROUP BY filter_id
    ) USING (filter_id)
""")

_EXPOSURE = f"{money('principal_amount', ACTIVE)} AS active_exposure"
_DELINQUENCY = f"""{pct(f"count(*) FILTER ({OVERDUE})", f"greatest(count(*) FILTER ({ACTIVE}), 1)")}
    AS delinquency_rate_pct"""
_RECOVERY_PCT = f"{pct('sum(repaid)', 'sum(principal_amount)')} AS recovery_rate_pct"
_MEAN_DPD = f"avg(days_past_due) FILTER ({ACTIVE}) AS avg_dpd"

KPIS = f"""
    {_EXPOSURE}, {_DELINQUENCY}, {_RECOVERY_PCT}, {_MEAN_DPD},
    '₹' || format('{{:,}}', printf('%.0f', active_exposure)::HUGEINT) AS exposure_label,
    printf('%.1f%%', delinquency_rate_pct) AS delinquency_label,
    printf('%.1f%%', recovery_rate_pct) AS recovery_label,
    printf('%.1f days', avg_dpd) AS dpd_label"""

DASHBOARD_KPIS = with_book_ctes(
    f"SELECT filter_id, {KPIS} FROM dashboard_filters LEFT JOIN facts ON {_LOAN_MATCHES_FILTER} GROUP BY 1"
)

DASHBOARD_CHARTS = with_book_ctes(f"""
    WITH chosen AS (SELECT filter_id, active.* FROM dashboard_filters JOIN active ON {_LOAN_MATCHES_FILTER}),
    bucketed AS (
        SELECT filter_id, dpd_bucket, loan_id, principal_amount FROM chosen
        UNION ALL
        SELECT filter_id, unnest((SELECT list(dpd_bucket) FROM buckets)), NULL, NULL
        FROM dashboard_filters
    )
    SELECT filter_id, 'exposure_by_bucket' AS chart, dpd_bucket AS label,
        {money("principal_amount")} AS value
    FROM bucketed GROUP BY ALL
    UNION ALL
    SELECT filter_id, 'loans_by_bucket', dpd_bucket, count(loan_id) FROM bucketed GROUP BY ALL
    UNION ALL
    SELECT filter_id, 'delinquency_by_segment', segment,
        {pct("count(*) FILTER (days_past_due > 0)", "count(loan_id)")}
    FROM chosen WHERE segment IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT filter_id, 'avg_dpd_by_loan_type', loan_type, avg(days_past_due)
    FROM chosen WHERE loan_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT filter_id, 'monthly_collections', {month("payment_date")}, {money("amount_paid")}
    FROM dashboard_filters JOIN paid ON {_LOAN_MATCHES_FILTER} GROUP BY ALL
""")

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT 'rows' AS panel, '{table}' AS label, count(*)::DOUBLE AS value FROM {table}"
    for table in ("customers", "loans", "repayments")
)

SERVE_CLEAN_BOOK = f"""
    WITH dashboard_filters AS (
        SELECT 0 AS filter_id, '' AS filter_name,
            NULL::TEXT[] AS segments, NULL::TEXT[] AS states, NULL::TEXT[] AS loan_types
    )
    FROM ({with_book_ctes(_ROW_COUNTS)})
    UNION ALL
    SELECT 'kpis',
        unnest(['active_exposure', 'delinquency_rate_pct', 'recovery_rate_pct', 'avg_dpd']),
        unnest([active_exposure, delinquency_rate_pct, recovery_rate_pct, avg_dpd])
    FROM ({DASHBOARD_KPIS})
    UNION ALL
    SELECT chart, label, value FROM ({DASHBOARD_CHARTS})
"""

LOAN_DRILLDOWN = with_book_ctes(f"SELECT ingest_seq, {LOAN_FIELDS} FROM facts")

RISK_CUBE = with_book_ctes(f"""
    SELECT [
            'segment+state+loan_type', 'segment+state', 'segment+loan_type', 'segment',
            'state+loan_type', 'state', 'loan_type', 'total'
        ][grouping(segment, state, loan_type) + 1] AS level,
        segment, state, loan_type, count(*) AS loans, count(*) FILTER ({ACTIVE}) AS active_loans,
        {_EXPOSURE}, {_DELINQUENCY}, {_MEAN_DPD}, {_RECOVERY_PCT}
    FROM facts GROUP BY CUBE (segment, state, loan_type) HAVING count(*) > 0
""")

SQL_DELINQUENCY_BY_BUCKET = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY min(days_past_due) NULLS FIRST)::INT AS position,
        dpd_bucket, count(*) AS loan_count, {money("principal_amount")} AS total_exposure,
        ({round_quotient("sum(principal_amount) * 100", "count(*) * 100", 2)})::DOUBLE AS avg_loan_size
    FROM active GROUP BY dpd_bucket
""")

SQL_DELINQUENCY_BY_SEGMENT = with_book_ctes(f"""
    SELECT row_number() OVER (
        ORDER BY delinquency_rate_pct DESC NULLS LAST, segment NULLS FIRST
    )::INT AS position, *
    FROM (
        SELECT segment, count(loan_id) AS total_loans,
            count(*) FILTER (days_past_due > 0) AS delinquent_loans,
            ({round_quotient("100 * delinquent_loans", "total_loans", 2)})::DOUBLE AS delinquency_rate_pct
        FROM active GROUP BY segment
    )
""")

SQL_PORTFOLIO_RECOVERY = with_book_ctes(f"""
    SELECT CASE WHEN sum(payments) > 0
        THEN {round_quotient("sum(repaid) * 10000", "sum(principal_amount) * 100", 2)}
    END::DOUBLE AS portfolio_recovery_rate_pct
    FROM facts
""")

SQL_AVG_DPD_BY_LOAN_TYPE = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY avg_dpd DESC NULLS LAST, loan_type NULLS FIRST)::INT
        AS position, *
    FROM (
        SELECT loan_type,
            ({round_quotient("sum(days_past_due)", "count(days_past_due)", 1)})::DOUBLE AS avg_dpd,
            count(*) AS loan_count
        FROM active GROUP BY loan_type
    )
""")

SQL_MONTHLY_COLLECTIONS = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY collection_month NULLS FIRST)::INT AS position, *
    FROM (
        SELECT {month("payment_date")} AS collection_month,
            {money("amount_paid")} AS total_collected, count(DISTINCT loan_id) AS loans_touched
        FROM repayments GROUP BY ALL
    )
""")

SQL_TOP_RISK_STATES = with_book_ctes(f"""
    SELECT row_number() OVER (ORDER BY sum(principal_amount) DESC, state NULLS FIRST)::INT
            AS position,
        state, count(loan_id) AS loans_90plus, {money("principal_amount")} AS exposure_90plus
    FROM active WHERE days_past_due > 90 GROUP BY state QUALIFY position <= 10
""")

SQL_OVER_PORTFOLIO = with_book_ctes(f"""
    SELECT segment, loan_status, count(*) AS loans, {money("principal_amount")} AS total_principal,
        {money("repaid")} AS total_repaid
    FROM facts GROUP BY segment, loan_status
""")

PUBLISH_TABLES = with_book_ctes(
    " UNION ALL ".join(f"""SELECT '{t.name}' AS table_name, count(*) AS row_count,
            count(DISTINCT {(t.parent or t).key}) AS join_keys,
            {money(t.money or "0")} AS total_money,
            min({t.date}) AS first_date, max({t.date}) AS last_date
        FROM {t.name}""" for t in TABLES)
)

_REPORT = f"""
    SELECT row_number() OVER (ORDER BY part, position, loan_type)::INT AS row_no,
        * EXCLUDE (part, position)
    FROM (
        SELECT 1 AS part, 'delinquency_by_bucket' AS report_section, * FROM ({bucket_summary_sql("active")})
        UNION ALL BY NAME
        SELECT 2 AS part, 'delinquency_by_segment' AS report_section, *
        FROM ({delinquency_rate_sql("segment")})
        UNION ALL BY NAME
        SELECT 3 AS part, 'recovery_by_loan_type' AS report_section, loan_type, recovery_rate_pct
        FROM ({_RECOVERY}) WHERE scope = 'loan_type'
        UNION ALL BY NAME
        SELECT 4 AS part, 'avg_dpd_by_loan_type' AS report_section, position, loan_type, avg_dpd
        FROM ({_DPD}) WHERE scope = 'loan_type'
    )"""
STAKEHOLDER_REPORT = with_book_ctes(_REPORT)

EXPORT_REPAYMENTS_BY_MONTH = with_book_ctes(f"""
    SELECT coalesce({month("payment_date")}, 'undated') AS month, count(*) AS row_count,
        {money("amount_paid")} AS total_paid, count(DISTINCT loan_id) AS loans,
        coalesce(sum(length(payment_method)), 0)::BIGINT AS method_chars
    FROM repayments GROUP BY ALL
""")

FULL_REFRESH = with_book_ctes(f"""
    SELECT (SELECT count(*) FROM customers) AS customers, count(*) AS loans,
        (SELECT count(*) FROM repayments) AS repayments,
        (SELECT sum(rows_affected) FROM ({RULE_COUNTS}))::BIGINT AS rule_hits,
        (SELECT count(*) FROM ({_REPORT})) AS report_rows,
        {_RECOVERY_PCT}, {_MEAN_DPD}
    FROM facts
""")
