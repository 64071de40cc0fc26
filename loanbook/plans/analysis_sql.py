"""DuckDB SQL equivalents of the `analysis` plans."""

from loanbook.plans.book_sql import (
    ACTIVE,
    BUCKET,
    OVERDUE,
    SNAPSHOT_CTES,
    day,
    known,
    money,
    month,
    with_book_ctes,
    pct,
    round_quotient,
)
from loanbook.plans.cleaning_sql import folded

LOANS_WITH_REPAID = with_book_ctes(f"""
    SELECT ingest_seq, loan_id, customer_id, segment, state, loan_type, loan_status,
        principal_amount, payments, repaid::DOUBLE AS total_repaid, last_payment_date,
        {pct("repaid", "principal_amount")} AS recovery_pct
    FROM facts
""")

CUSTOMER_EXPOSURE = with_book_ctes(f"""
    SELECT c.customer_id, c.segment, c.state, count(f.ingest_seq) AS loans,
        {money("principal_amount")} AS total_principal,
        {money("principal_amount", ACTIVE)} AS active_exposure,
        {money("principal_amount", OVERDUE)} AS overdue_exposure,
        max(days_past_due) FILTER ({ACTIVE}) AS worst_dpd,
        {money("repaid")} AS total_repaid, max(last_payment_date) AS last_payment_date
    FROM customers c LEFT JOIN facts f ON f.customer_id = c.customer_id
    WHERE c.customer_id IS NOT NULL GROUP BY ALL
""")

EXPOSURE_CONCENTRATION = with_book_ctes(f"""
    SELECT customer_id, row_number() OVER largest AS position, held::DOUBLE AS active_exposure,
        {pct("held", "sum(held) OVER ()")} AS share_pct,
        {pct("sum(held) OVER largest", "sum(held) OVER ()")} AS cumulative_share_pct
    FROM (SELECT customer_id, sum(principal_amount) AS held FROM active GROUP BY ALL)
    WHERE held > 0
    WINDOW largest AS (ORDER BY held DESC, customer_id)
""")

COLLECTIONS_WORKLIST = with_book_ctes("""
    SELECT state,
        row_number() OVER (
            PARTITION BY state
            ORDER BY greatest(principal_amount - repaid, 0) DESC, days_past_due DESC, loan_id
        )::INT AS position,
        loan_id, customer_id, segment, days_past_due,
        greatest(principal_amount - repaid, 0)::DOUBLE AS unpaid, last_payment_date
    FROM active WHERE loan_id IS NOT NULL AND days_past_due > 90 QUALIFY position <= 50
""")

CROSS_DEFAULT_WATCHLIST = with_book_ctes("""
    SELECT a.ingest_seq, a.loan_id, a.customer_id, a.principal_amount, a.days_past_due,
        count(*) AS defaulted_loans, sum(other.principal_amount)::DOUBLE AS defaulted_principal
    FROM active a JOIN loans other ON other.customer_id = a.customer_id
    WHERE coalesce(a.days_past_due, 0) <= 90 AND (other.loan_status = 'Written Off'
        OR other.loan_status = 'Active' AND other.days_past_due > 90)
    GROUP BY ALL
""")

DERIVE_LOAN_STATUS = with_book_ctes("""
    SELECT ingest_seq, loan_id, days_past_due, loan_status,
        CASE WHEN loan_status = 'Closed' THEN 'Closed' WHEN days_past_due > 180 THEN 'Written Off'
            ELSE 'Active' END AS derived_status,
        loan_status IS DISTINCT FROM derived_status AS status_differs,
        CASE WHEN days_past_due BETWEEN 1 AND DATE '2026-07-01' - DATE '0001-01-01'
            THEN (DATE '2026-07-01' - days_past_due)::VARCHAR END AS overdue_since
    FROM loans
""")

VINTAGE_DELINQUENCY = with_book_ctes(f"""
    SELECT {month("disbursement_date")} AS cohort, count(*) AS loans,
        {money("principal_amount")} AS total_principal,
        count(*) FILTER ({ACTIVE}) AS active_loans,
        count(*) FILTER (loan_status = 'Written Off') AS written_off_loans,
        count(*) FILTER ({OVERDUE}) AS delinquent_loans,
        count(*) FILTER ({ACTIVE} AND days_past_due > 90) AS loans_90plus,
        {pct("delinquent_loans", "active_loans")} AS delinquency_rate_pct,
        {pct("written_off_loans", "count(*)")} AS write_off_rate_pct
    FROM loans GROUP BY 1
""")

FIRST_PAYMENT_DEFAULTS = with_book_ctes(f"""
    WITH judged AS (
        SELECT *, NOT EXISTS (
            FROM repayments r
            WHERE r.loan_id = l.loan_id AND amount_paid > 0 AND payment_date <= l.deadline
        ) AS missed
        FROM (
            SELECT *, disbursement_date + INTERVAL 1 MONTH + INTERVAL 30 DAYS AS deadline FROM loans
        ) l
        WHERE loan_id IS NOT NULL AND deadline < DATE '2026-07-01'
    )
    SELECT {month("disbursement_date")} AS cohort, loan_type, count(*) AS loans,
        count(*) FILTER (missed) AS missed_loans,
        {money("principal_amount", "missed")} AS missed_principal,
        {pct("missed_loans", "count(*)")} AS missed_pct
    FROM judged GROUP BY 1, 2
""")

_IS_DEFAULTED = "(loan_status = 'Written Off' OR days_past_due > 90) IS TRUE"

SCORE_DISCRIMINATION = with_book_ctes(f"""
    WITH scored AS (SELECT segment, credit_score, {_IS_DEFAULTED} AS bad FROM facts WHERE credit_score > 0),
    scoped AS (
        SELECT 'overall' AS scope, NULL AS segment, credit_score, bad FROM scored
        UNION ALL SELECT 'overall', NULL, NULL, NULL
        UNION ALL SELECT 'segment', * FROM scored WHERE segment IS NOT NULL
    ),
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            count(*) FILTER (bad) OVER rising / nullif(count(*) FILTER (bad) OVER whole, 0)
            - count(*) FILTER (NOT bad) OVER rising
                / nullif(count(*) FILTER (NOT bad) OVER whole, 0) AS gap
        FROM scoped
        WINDOW whole AS (PARTITION BY scope, segment), rising AS (whole ORDER BY credit_score)
    )
    SELECT scope, segment, count(*) FILTER (bad) AS bad_loans,
        count(*) FILTER (NOT bad) AS good_loans,
        (sum(mid_rank) FILTER (NOT bad) - good_loans * (good_loans + 1) / 2)
            / nullif(good_loans * bad_loans, 0) AS auc,
        max(abs(gap)) AS ks
    FROM ranked GROUP BY scope, segment
""")

COLLECTIONS_TREND_BY_SEGMENT = with_book_ctes(f"""
    WITH months AS (
        SELECT segment, date_trunc('month', payment_date) AS period, sum(amount_paid) AS amount
        FROM paid WHERE payment_date IS NOT NULL GROUP BY ALL
    )
    SELECT a.segment, {month("a.period")} AS month, a.amount::DOUBLE AS total_collected,
        {money("b.amount", "date_diff('month', b.period, a.period) = 1")} AS previous_collected,
        {pct("total_collected - previous_collected", "previous_collected")} AS growth_pct,
        {money("b.amount", "date_diff('month', b.period, a.period) <= 2")} AS trailing_3_months,
        {money("b.amount")} AS collected_to_date
    FROM months a JOIN months b ON a.segment = b.segment AND b.period <= a.period
    GROUP BY a.segment, a.period, a.amount
""")

PAYMENT_METHOD_MIX = with_book_ctes(f"""
    SELECT {month("payment_date")} AS month,
        {money("amount_paid", "way = 'NACH'")} AS nach,
        {money("amount_paid", "way = 'UPI'")} AS upi,
        {money("amount_paid", "way = 'CHEQUE'")} AS cheque,
        {money("amount_paid", "way = 'CASH'")} AS cash,
        {money("amount_paid", "way = 'NEFT'")} AS neft,
        {money("amount_paid", "way NOT IN ('NACH', 'UPI', 'CHEQUE', 'CASH', 'NEFT')")} AS other,
        {money("amount_paid")} AS total_collected
    FROM (SELECT *, coalesce({folded("payment_method")}, '') AS way FROM repayments) GROUP BY ALL
""")

REPAYMENT_RUNNING_TOTAL = with_book_ctes("""
    SELECT ingest_seq, loan_id, payment_date, amount_paid, row_number() OVER so_far AS payment_no,
        (sum(amount_paid) OVER so_far)::DOUBLE AS cumulative_paid,
        (principal_amount - sum(amount_paid) OVER so_far)::DOUBLE AS principal_left,
        (payment_date - lag(payment_date) OVER so_far)::INT AS days_since_previous
    FROM paid
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY payment_date NULLS LAST, ingest_seq)
""")

RECOVERY_CURVES = with_book_ctes(f"""
    WITH lent AS (
        SELECT {month("disbursement_date")} AS cohort, sum(principal_amount) AS principal,
            unnest(range(date_diff('month', min(disbursement_date), DATE '2026-07-01'))) AS age
        FROM loans WHERE disbursement_date < DATE '2026-07-01' GROUP BY 1
    ),
    back AS (
        SELECT {month("disbursement_date")} AS cohort,
            greatest(date_diff('month', disbursement_date, payment_date), 0) AS age,
            sum(amount_paid) AS amount
        FROM paid WHERE payment_date < DATE '2026-07-01' GROUP BY ALL
    )
    SELECT cohort, age::INT AS months_on_book, principal::DOUBLE AS cohort_principal,
        coalesce(amount, 0)::DOUBLE AS collected,
        coalesce(sum(amount) OVER (PARTITION BY cohort ORDER BY age), 0)::DOUBLE
            AS cumulative_collected,
        {pct("cumulative_collected", "principal")} AS recovery_pct
    FROM lent LEFT JOIN back USING (cohort, age)
""")


def _schedule_sql(loans_table: str) -> str:
    instalment = round_quotient(
        "principal_amount::DECIMAL(30, 2) * 1000000", "term * 1000000", 2
    )
    return f"""
        SELECT *, (disbursement_date + to_months(instalment_no))::DATE AS due_date,
            ({instalment})::DECIMAL(18, 2) AS instalment
        FROM (
            SELECT *, greatest(tenor_months, 1) AS term,
                unnest(generate_series(1, ceil(greatest(tenor_months, 1))::INT))::INT
                    AS instalment_no
            FROM {loans_table} WHERE principal_amount IS NOT NULL AND {known("tenor_months")} <= 600
        )"""


EXPAND_INSTALMENTS = f"""
    WITH dated AS (
        SELECT * REPLACE ({day("disbursement_date")} AS disbursement_date) FROM loans_raw
    )
    SELECT ingest_seq, loan_id, instalment_no, due_date, instalment FROM ({_schedule_sql("dated")})
"""

PAYMENT_ALLOCATION = with_book_ctes(f"""
    WITH due AS (
        SELECT loan_id, instalment_no, due_date, instalment::DECIMAL(30, 2) * instalment_no AS high,
            high - instalment AS low
        FROM ({_schedule_sql("loans")}) WHERE instalment > 0
    ),
    stretches AS (
        FROM due
        UNION ALL BY NAME
        SELECT loan_id, coalesce(max(high), 0) AS low
        FROM loans LEFT JOIN due USING (loan_id) GROUP BY loan_id
    ),
    running AS (
        SELECT *, sum(amount_paid) OVER (
            PARTITION BY loan_id ORDER BY payment_date NULLS LAST, ingest_seq
        ) AS reached
        FROM repayments
    )
    SELECT ingest_seq, loan_id, payment_date, instalment_no, due_date,
        (least(reached, high) - greatest(reached - amount_paid, low))::DECIMAL(18, 2) AS allocated,
        (payment_date - due_date)::INT AS days_late, (reached >= high) IS TRUE AS settles
    FROM running JOIN stretches USING (loan_id)
    WHERE least(reached, high) > greatest(reached - amount_paid, low)
""")

_BECAME_ACTIVE = "after = 'Active' AND before IS DISTINCT FROM 'Active'"
_DISBURSED_IN_PERIOD = (
    "date_trunc('month', disbursement_date) IS NOT DISTINCT FROM period"
)
_BRIDGE_CONDITIONS = {
    "opening_exposure": "before = 'Active'",
    "new_lending": f"{_BECAME_ACTIVE} AND {_DISBURSED_IN_PERIOD}",
    "other_in": f"{_BECAME_ACTIVE} AND NOT ({_DISBURSED_IN_PERIOD})",
    "closed": "before = 'Active' AND after = 'Closed'",
    "written_off": "before = 'Active' AND after = 'Written Off'",
    "other_out": "before = 'Active' AND (after IN ('Active', 'Closed', 'Written Off')) IS NOT TRUE",
    "closing_exposure": "after = 'Active'",
}

EXPOSURE_BRIDGE = with_book_ctes(
    f"""
    SELECT {month("period")} AS month, segment,
        {", ".join(f"{money('principal_amount', condition)} AS {alias}" for alias, condition in _BRIDGE_CONDITIONS.items())}
    FROM (SELECT loan_id, period, loan_status AS after FROM snapshots)
    FULL JOIN (
        SELECT loan_id, (period + INTERVAL 1 MONTH)::DATE AS period, loan_status AS before
        FROM snapshots
    ) USING (loan_id, period)
    JOIN facts USING (loan_id)
    WHERE 'Active' IN (before, after)
        AND period > (SELECT min(snapshot_date) FROM loan_snapshots)
        AND period <= (SELECT max(snapshot_date) FROM loan_snapshots)
    GROUP BY ALL
    """,
    SNAPSHOT_CTES,
)

COLLECTION_EFFICIENCY = with_book_ctes(f"""
    SELECT {month("due_date")} AS month, loan_type, count(instalment) AS instalments_due,
        {money("instalment")} AS amount_due, {money("amount_paid")} AS amount_collected,
        {pct("amount_collected", "amount_due")} AS efficiency_pct
    FROM (
        SELECT due_date, loan_type, instalment, NULL AS amount_paid FROM ({_schedule_sql("loans")})
        UNION ALL
        SELECT payment_date, loan_type, NULL, amount_paid FROM paid
        WHERE disbursement_date IS NOT NULL AND tenor_months <= 600
    )
    WHERE due_date < DATE '2026-07-01' GROUP BY 1, 2
""")

ARREARS_FROM_PAYMENTS = with_book_ctes(f"""
    WITH received AS (
        SELECT loan_id, sum(amount_paid) AS amount FROM repayments
        WHERE payment_date < DATE '2026-07-01' GROUP BY loan_id
    ),
    lines AS (
        SELECT *, coalesce(amount, 0) AS cash, due_date < DATE '2026-07-01' AS due,
            instalment::DECIMAL(30, 2) * instalment_no <= coalesce(amount, 0) AS covered
        FROM ({_schedule_sql("active")}) LEFT JOIN received USING (loan_id)
        WHERE loan_id IS NOT NULL AND due_date IS NOT NULL AND instalment > 0
    )
    SELECT loan_id, count(*) FILTER (due)::INT AS instalments_due,
        count(*) FILTER (covered)::INT AS instalments_covered, cash::DOUBLE AS paid,
        greatest(coalesce(sum(instalment) FILTER (due), 0) - cash, 0)::DOUBLE AS arrears,
        coalesce(DATE '2026-07-01' - min(due_date) FILTER (due AND NOT covered), 0)::INT
            AS derived_dpd,
        days_past_due AS stored_dpd
    FROM lines GROUP BY loan_id, cash, days_past_due
""")

OUTSTANDING_BALANCE = with_book_ctes(f"""
    WITH RECURSIVE monthly AS (
        SELECT loan_id, greatest(date_diff('month', disbursement_date, payment_date), 1) AS age,
            sum(amount_paid)::DOUBLE AS amount
        FROM paid WHERE payment_date IS NOT NULL GROUP BY ALL
    ),
    rolled AS (
        SELECT loan_id, coalesce(interest_rate, 0) AS rate, 0 AS age,
            date_trunc('month', disbursement_date)::DATE AS period,
            principal_amount::DOUBLE AS balance, 0::DOUBLE AS interest
        FROM loans
        WHERE loan_id IS NOT NULL AND principal_amount > 0 AND disbursement_date < DATE '2026-07-01'
        UNION ALL
        SELECT r.loan_id, rate, r.age + 1, (period + INTERVAL 1 MONTH)::DATE,
            balance + balance * rate / 1200 - coalesce(amount, 0), interest + balance * rate / 1200
        FROM rolled r LEFT JOIN monthly m ON m.loan_id = r.loan_id AND m.age = r.age + 1
        WHERE balance >= 0.005 AND period < DATE '2026-06-01'
    )
    SELECT loan_id, CASE WHEN r.balance < 0.005 THEN 0 ELSE r.balance END AS balance,
        interest AS interest_accrued,
        CASE WHEN r.balance < 0.005 THEN {month("period")} END AS paid_off_month
    FROM rolled r QUALIFY age = max(age) OVER (PARTITION BY loan_id)
""")

DELINQUENCY_TREND_BY_SEGMENT = with_book_ctes(
    f"""
    WITH rates AS (
        SELECT period, segment, count(*) AS active_loans,
            count(*) FILTER (s.days_past_due > 0) AS delinquent_loans,
            {money("principal_amount", "s.days_past_due > 0")} AS overdue_exposure,
            {pct("delinquent_loans", "active_loans")} AS delinquency_rate_pct
        FROM snapshots s JOIN facts USING (loan_id)
        WHERE s.loan_status = 'Active' AND segment IS NOT NULL GROUP BY period, segment
    )
    SELECT {month("b.period")} AS month, b.* EXCLUDE (period),
        b.delinquency_rate_pct - a.delinquency_rate_pct AS change_points
    FROM rates b LEFT JOIN rates a
        ON a.segment = b.segment AND a.period + INTERVAL 1 MONTH = b.period
    """,
    SNAPSHOT_CTES,
)

ROLL_RATES = with_book_ctes(
    f"""
    SELECT {month("period")} AS month, from_standing, to_standing, count(*) AS loans,
        {pct("count(*)", "sum(count(*)) OVER (PARTITION BY period, from_standing)")} AS roll_pct
    FROM moves GROUP BY period, from_standing, to_standing
    """,
    SNAPSHOT_CTES,
)

VINTAGE_CURVES = with_book_ctes(
    f"""
    WITH members AS (
        SELECT loan_id, disbursement_date, {month("disbursement_date")} AS cohort,
            count(loan_id) OVER (PARTITION BY cohort) AS cohort_loans
        FROM loans
    ),
    seen AS (
        SELECT *, date_diff('month', disbursement_date, period)::INT AS months_on_book
        FROM snapshots JOIN members USING (loan_id) WHERE months_on_book >= 0
    ),
    ages AS (
        SELECT cohort, months_on_book, cohort_loans, count(*) AS observed_loans,
            count(*) FILTER (days_past_due > 30) AS loans_30plus
        FROM seen GROUP BY ALL
    )
    SELECT *, {pct("ever_bad_loans", "cohort_loans")} AS ever_bad_pct
    FROM (
        SELECT *, (
            SELECT count(DISTINCT loan_id) FROM seen s
            WHERE s.cohort = a.cohort AND s.months_on_book <= a.months_on_book AND {_IS_DEFAULTED}
        ) AS ever_bad_loans
        FROM ages a
    )
    """,
    SNAPSHOT_CTES,
)

DELINQUENCY_SPELLS = with_book_ctes(
    f"""
    WITH spells AS (
        SELECT loan_id, min(period) AS opening, max(period) AS closing, count(*)::INT AS months,
            max(days_past_due) AS peak_dpd
        FROM (
            SELECT *, year(period) * 12 + month(period)
                - row_number() OVER (PARTITION BY loan_id ORDER BY period) AS island
            FROM snapshots WHERE {OVERDUE}
        )
        GROUP BY loan_id, island
    )
    SELECT p.loan_id, row_number() OVER (PARTITION BY p.loan_id ORDER BY opening)::INT AS spell_no,
        {month("opening")} AS first_month, {month("closing")} AS last_month, months, peak_dpd,
        CASE standing WHEN '0 - Current' THEN 'cured' WHEN 'Closed' THEN 'closed'
            WHEN 'Written Off' THEN 'written_off' ELSE 'unknown' END AS outcome
    FROM spells p LEFT JOIN snapshots s
        ON s.loan_id = p.loan_id AND s.period = closing + INTERVAL 1 MONTH
    """,
    SNAPSHOT_CTES,
)

CURE_RATES = f"""
    SELECT {BUCKET} AS worst_bucket, count(*) AS spells,
        count(*) FILTER (outcome = 'cured') AS cured,
        count(*) FILTER (outcome = 'closed') AS closed,
        count(*) FILTER (outcome = 'written_off') AS written_off,
        {pct("cured", "cured + closed + written_off")} AS cure_rate_pct,
        avg(months) FILTER (outcome = 'cured') AS avg_months_to_cure
    FROM (SELECT *, peak_dpd AS days_past_due FROM ({DELINQUENCY_SPELLS})) GROUP BY 1
"""

COLLECTIONS_BY_PRIOR_BUCKET = with_book_ctes(
    f"""
    SELECT {month("payment_date")} AS month,
        CASE WHEN snapshot_date IS NULL THEN 'No snapshot' ELSE coalesce(standing, 'Other') END
            AS prior_standing,
        count(*) AS payments, count(DISTINCT r.loan_id) AS loans,
        {money("amount_paid")} AS total_collected
    FROM repayments r ASOF LEFT JOIN snapshots s
        ON s.loan_id = r.loan_id AND r.payment_date > s.snapshot_date
    WHERE payment_date IS NOT NULL GROUP BY ALL
    """,
    SNAPSHOT_CTES,
)

ROLL_RATE_PROJECTION = with_book_ctes(
    f"""
    WITH RECURSIVE standings AS (
        SELECT dpd_bucket AS standing FROM buckets UNION ALL VALUES ('Closed'), ('Written Off')
    ),
    observed AS (
        SELECT from_standing, to_standing,
            count(*) / sum(count(*)) OVER (PARTITION BY from_standing) AS chance
        FROM moves WHERE from_standing NOT IN ('Closed', 'Written Off') GROUP BY 1, 2
    ),
    chances AS (
        FROM observed UNION ALL
        SELECT standing, standing, (standing NOT IN (SELECT from_standing FROM observed))::INT
        FROM standings
    ),
    outlook AS (
        SELECT 0 AS months_ahead, standing, count(ingest_seq)::DOUBLE AS expected_loans,
            {money("principal_amount")} AS expected_principal
        FROM standings LEFT JOIN active ON dpd_bucket = standing GROUP BY standing
        UNION ALL
        SELECT months_ahead + 1, to_standing, sum(expected_loans * chance),
            sum(expected_principal * chance)
        FROM outlook JOIN chances ON from_standing = standing WHERE months_ahead < 12 GROUP BY 1, 2
    )
    FROM outlook
    """,
    SNAPSHOT_CTES,
)
