"""DuckDB SQL equivalents of the `feeds` plans, each computed in one batch over the full feed."""

from loanbook.plans.book_sql import (
    ACTIVE,
    BUCKET,
    CHANGE_FEED_CTES,
    PAYMENT_FEED_CTES,
    LOAN_FIELDS,
    OVERDUE,
    PAYMENT_REPAIRS,
    day,
    money,
    month,
    with_book_ctes,
    pct,
)

_IN_TIME = "PARTITION BY loan_id ORDER BY changed_at NULLS FIRST, message_id"

UPSERT_LOANS = with_book_ctes(
    f"SELECT {LOAN_FIELDS}, message_id AS last_message_id FROM final_loans",
    CHANGE_FEED_CTES,
)

APPEND_REPAYMENTS = with_book_ctes(
    """
    SELECT * EXCLUDE (ingest_seq) FROM repayments
    UNION ALL BY NAME SELECT * EXCLUDE (sent_at) FROM added
    """,
    PAYMENT_FEED_CTES,
)

DAILY_BOOK_REFRESH = with_book_ctes(
    f"""
    WITH days AS (
        SELECT sent_at::DATE AS delivery_date FROM loan_updates
        UNION SELECT sent_at::DATE FROM repayment_feed
    ),
    standing AS (
        FROM days JOIN (
            FROM events
            LEFT JOIN (SELECT DISTINCT message_id, sent_at FROM loan_updates) USING (message_id)
        ) ON coalesce(sent_at::DATE, DATE '-infinity') <= delivery_date
        QUALIFY NOT gone AND row_number() OVER (
            PARTITION BY delivery_date, loan_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
        ) = 1
    ),
    candidates AS (
        FROM days JOIN (FROM repayments_raw UNION ALL BY NAME FROM repayment_feed)
            ON coalesce(sent_at::DATE, DATE '-infinity') <= delivery_date
        QUALIFY amount_paid IS NOT NULL AND row_number() OVER (
            PARTITION BY delivery_date, transaction_id ORDER BY ingest_seq NULLS LAST, message_id
        ) = 1
    ),
    lines AS (
        SELECT delivery_date, principal_amount FROM standing
        UNION ALL BY NAME
        SELECT delivery_date, abs(amount_paid) AS paid, gone IS NULL AS waits
        FROM candidates LEFT JOIN standing USING (delivery_date, loan_id)
    )
    SELECT delivery_date, count(principal_amount) AS loans,
        {money("principal_amount")} AS total_principal,
        count(*) FILTER (NOT waits) AS repayments, {money("paid", "NOT waits")} AS total_repaid,
        count(*) FILTER (waits) AS waiting_payments,
        {pct("total_repaid", "total_principal")} AS recovery_rate_pct
    FROM days LEFT JOIN lines USING (delivery_date) GROUP BY delivery_date
    """,
    CHANGE_FEED_CTES,
)

LOAN_VERSION_HISTORY = with_book_ctes(
    f"""
    WITH instants AS (
        SELECT *, CASE WHEN NOT gone
            THEN row(principal_amount, interest_rate, days_past_due, loan_status) END AS tracked
        FROM events
        QUALIFY row_number() OVER (PARTITION BY loan_id, changed_at ORDER BY message_id DESC) = 1
    ),
    changes AS (FROM instants QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER ({_IN_TIME})),
    spans AS (SELECT *, lead(changed_at) OVER ({_IN_TIME}) AS valid_to FROM changes)
    SELECT loan_id, row_number() OVER ({_IN_TIME})::INT AS version_no, changed_at AS valid_from,
        valid_to, valid_to IS NULL AS is_current,
        principal_amount, interest_rate, days_past_due, loan_status
    FROM spans WHERE NOT gone
    """,
    CHANGE_FEED_CTES,
)

RESTATE_MONTHLY_COLLECTIONS = with_book_ctes(
    f"""
    WITH ledger AS (
        SELECT sent_at::DATE AS arrived, {month("payment_date")} AS period, loan_id, amount_paid
        FROM (FROM repayments UNION ALL BY NAME FROM added)
    ),
    gains AS (
        SELECT arrived AS delivery_date, period AS collection_month, count(*) AS added_payments,
            {money("amount_paid")} AS added_amount
        FROM ledger WHERE arrived IS NOT NULL GROUP BY ALL
    )
    SELECT gains.*, {money("amount_paid")} AS total_collected,
        count(DISTINCT loan_id) AS loans_touched
    FROM gains JOIN ledger ON period IS NOT DISTINCT FROM collection_month
    WHERE arrived IS NULL OR arrived <= delivery_date GROUP BY ALL
    """,
    PAYMENT_FEED_CTES,
)

REMATCH_ORPHANS = with_book_ctes(
    f"""
    SELECT * REPLACE ({PAYMENT_REPAIRS}),
        CASE WHEN loan_id IN (SELECT loan_id FROM loans_raw) THEN 'loan_repaired'
            ELSE 'loan_arrived' END AS cause
    FROM first_repayments ANTI JOIN loans USING (loan_id)
    WHERE amount_paid IS NOT NULL AND loan_id IN (SELECT loan_id FROM final_loans)
    """,
    CHANGE_FEED_CTES,
)

DAILY_KPI_HISTORY = with_book_ctes(
    f"""
    WITH days AS (SELECT DATE '2026-07-01' + n::INT AS as_of_date FROM range(31) AS t(n)),
    standing AS (
        FROM days JOIN events ON coalesce(changed_at::DATE, DATE '-infinity') <= as_of_date
        QUALIFY row_number() OVER (
            PARTITION BY as_of_date, loan_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
        ) = 1
    )
    SELECT as_of_date, count(loan_id) AS active_loans,
        {money("principal_amount")} AS active_exposure,
        count(*) FILTER (days_past_due > 0) AS delinquent_loans,
        {pct("delinquent_loans", "greatest(active_loans, 1)")} AS delinquency_rate_pct,
        avg(days_past_due) AS avg_dpd
    FROM days LEFT JOIN (FROM standing WHERE {ACTIVE} AND NOT gone) USING (as_of_date)
    GROUP BY as_of_date
    """,
    CHANGE_FEED_CTES,
)

STREAM_CLEAN_REPAYMENTS = with_book_ctes("FROM streamed", PAYMENT_FEED_CTES)

STREAM_DAILY_COLLECTIONS = with_book_ctes(
    f"""
    SELECT payment_date, segment, count(*) AS payments, {money("amount_paid")} AS total_collected,
        count(*) FILTER (sent_at::DATE > payment_date) AS late_payments
    FROM streamed JOIN facts USING (loan_id) GROUP BY payment_date, segment
    """,
    PAYMENT_FEED_CTES,
)

STREAM_QUALITY_MONITOR = with_book_ctes(f"""
    WITH checked AS (
        SELECT date_trunc('hour', sent_at) - to_hours(unnest(range(6))) AS window_start,
            (loan_id IN (SELECT loan_id FROM loans)) IS NOT TRUE AS orphan,
            amount_paid IS NULL AS blank, (amount_paid < 0) IS TRUE AS negative,
            {day("payment_date")} IS NULL AS undated
        FROM (SELECT DISTINCT * FROM repayment_feed)
    )
    SELECT window_start, count(*) AS messages, count(*) FILTER (orphan) AS orphans,
        count(*) FILTER (blank) AS null_amounts, count(*) FILTER (negative) AS negative_amounts,
        count(*) FILTER (undated) AS invalid_dates,
        {pct("count(*) FILTER (orphan OR blank OR negative OR undated)", "count(*)")} AS defect_pct
    FROM checked GROUP BY window_start
""")

STREAM_BUCKET_EXPOSURE = with_book_ctes(
    f"""
    SELECT dpd_bucket, count(loan_id) AS loan_count, {money("principal_amount")} AS total_exposure,
        {pct("count(loan_id)", "sum(count(loan_id)) OVER ()")} AS pct_of_portfolio
    FROM buckets LEFT JOIN final_loans ON dpd_bucket = {BUCKET} AND {ACTIVE} GROUP BY dpd_bucket
    """,
    CHANGE_FEED_CTES,
)

STREAM_DELINQUENCY_ALERTS = with_book_ctes(
    f"""
    SELECT message_id, loan_id, changed_at,
        lag(CASE WHEN NOT gone THEN days_past_due END) OVER ({_IN_TIME}) AS previous_dpd,
        days_past_due, principal_amount
    FROM (SELECT *, (NOT gone AND {ACTIVE} AND days_past_due > 90) IS TRUE AS severe FROM events)
    QUALIFY severe AND message_id IS NOT NULL AND lag(severe) OVER ({_IN_TIME}) IS NOT TRUE
    """,
    CHANGE_FEED_CTES,
)

STREAM_OVERDUE_FOLLOW_UP = f"""
    SELECT n.message_id, n.loan_id, changed_at, days_past_due, p.message_id AS payment_message_id,
        p.sent_at AS payment_sent_at, abs(amount_paid) AS amount_paid
    FROM loan_updates n LEFT JOIN (FROM repayment_feed WHERE amount_paid <> 0) p
        ON p.loan_id = n.loan_id
        AND p.sent_at BETWEEN changed_at AND changed_at + INTERVAL 168 HOURS
    WHERE n.loan_id IS NOT NULL AND is_deleted IS NOT TRUE AND {OVERDUE}
    QUALIFY row_number() OVER (PARTITION BY n.message_id ORDER BY p.sent_at, p.message_id) = 1
"""

STREAM_PAYMENT_BURSTS = f"""
    WITH gaps AS (
        SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY loan_id ORDER BY sent_at) AS gap
        FROM (SELECT DISTINCT * FROM repayment_feed WHERE loan_id IS NOT NULL)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES)
            OVER (PARTITION BY loan_id ORDER BY sent_at) AS burst
        FROM gaps
    )
    SELECT loan_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        count(*) AS messages, {money("abs(amount_paid)")} AS total_amount
    FROM numbered GROUP BY loan_id, burst HAVING count(*) > 1
"""
