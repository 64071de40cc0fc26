"""DuckDB SQL equivalents of the `cleaning` plans."""

from string import ascii_lowercase, ascii_uppercase

from loanbook.plans.book_sql import (
    SNAPSHOT_CTES,
    day,
    first_row_per_key,
    known,
    money,
    with_book_ctes,
)
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, TABLES, Table

CLEAN_CUSTOMERS = with_book_ctes("FROM customers")
CLEAN_LOANS = with_book_ctes("FROM loans")
CLEAN_REPAYMENTS = with_book_ctes("FROM repayments")

CLEAN_PORTFOLIO = with_book_ctes(
    " UNION ALL ".join(
        f"""SELECT '{t.name}' AS table_name, (SELECT count(*) FROM {t.name}_raw) AS raw_rows,
            count(*) AS clean_rows, (SELECT count(*) FROM {t.name}_raw) - count(*) AS removed_rows
        FROM {t.name}"""
        for t in TABLES
    )
)


def _duplicates_sql(table: Table) -> str:
    return f"{table.name}_raw ANTI JOIN first_{table.name} USING (ingest_seq)"


def _orphans(table: Table) -> str:
    return (
        f"first_{table.name} ANTI JOIN {table.parent.name} USING ({table.parent.key})"
    )


def _missing_amount_sql(table: Table) -> str:
    parent = table.parent
    return (
        f"first_{table.name} SEMI JOIN {parent.name} USING ({parent.key})"
        f" WHERE {table.money} IS NULL"
    )


def _turned(table: Table) -> str:
    return f"kept_{table.name} WHERE {table.money} < 0 AND {table is REPAYMENTS}"


# Each table's cleaning rules, in order, mapped to the FROM clause that selects the affected rows.
_HITS = {
    CUSTOMERS: {
        "duplicate_customer_id_removed": _duplicates_sql(CUSTOMERS),
        "missing_credit_score_imputed_with_median": (
            f"imputed WHERE {known('credit_score')} IS NULL"
        ),
        "credit_score_out_of_range_clipped": "imputed WHERE score < 300 OR score > 900",
        "invalid_onboarding_date": "customers WHERE onboarding_date IS NULL",
    },
    LOANS: {
        "duplicate_loan_id_removed": _duplicates_sql(LOANS),
        "orphan_loans_no_matching_customer_removed": _orphans(LOANS),
        "null_principal_amount_removed": _missing_amount_sql(LOANS),
        "negative_interest_rate_corrected_to_absolute": "kept_loans WHERE interest_rate < 0",
        "missing_tenor_months_imputed_with_median": (
            f"kept_loans WHERE {known('tenor_months')} IS NULL"
        ),
        "invalid_disbursement_date": "loans WHERE disbursement_date IS NULL",
        "unrecognized_loan_status": (
            "loans WHERE coalesce(loan_status, '') NOT IN ('Active', 'Closed', 'Written Off')"
        ),
    },
    REPAYMENTS: {
        "duplicate_transaction_id_removed": _duplicates_sql(REPAYMENTS),
        "orphan_repayments_no_matching_loan_removed": _orphans(REPAYMENTS),
        "null_amount_paid_removed": _missing_amount_sql(REPAYMENTS),
        "negative_amount_paid_corrected_to_absolute": "kept_repayments WHERE amount_paid < 0",
        "invalid_payment_date": "repayments WHERE payment_date IS NULL",
    },
}
_REPORTED = [
    (table, rule, from_clause)
    for table, rules in _HITS.items()
    for rule, from_clause in rules.items()
]
_FLOORED = (
    LOANS,
    "negative_days_past_due_floored",
    "kept_loans WHERE days_past_due < 0",
)

RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT {rule_no} AS rule_no, '{table.name}' AS "table", '{rule}' AS rule,
        count(*) AS rows_affected, '' AS detail
    FROM {from_clause}"""
    for rule_no, (table, rule, from_clause) in enumerate(_REPORTED, 1)
)
QUALITY_REPORT = with_book_ctes(RULE_COUNTS)

_LOGGED = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, ingest_seq, {table.key} AS record_id, '{rule}' AS rule
    FROM {from_clause}"""
    for table, rule, from_clause in [*_REPORTED, _FLOORED]
)
ROW_AUDIT_LOG = with_book_ctes(f"""
    SELECT *, CASE WHEN ends_with(rule, '_removed') THEN 'removed'
        WHEN regexp_matches(rule, '^(invalid|unrecognized)') THEN 'flagged'
        ELSE 'corrected' END AS action
    FROM ({_LOGGED})
""")

CLEANING_RECONCILIATION = with_book_ctes(
    " UNION ALL ".join(
        f"""SELECT '{t.name}' AS table_name, '{stage}' AS stage, count(*) AS row_count,
            {money(amount)} AS amount
        FROM {from_clause}"""
        for t in (LOANS, REPAYMENTS)
        for stage, from_clause, amount in (
            ("raw", f"{t.name}_raw", t.money),
            ("duplicate", _duplicates_sql(t), t.money),
            ("orphan", _orphans(t), t.money),
            ("null_money", _missing_amount_sql(t), t.money),
            ("sign_fix", _turned(t), f"-2 * {t.money}"),
            ("clean", t.name, t.money),
        )
    )
)


def _parse_csv_sql(table: Table) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    line_pattern = ",".join([field_pattern] * len(table.fields))
    extract_exprs = ", ".join(
        f"regexp_extract(line, '^{line_pattern}$', {group_index}) AS {name}"
        for group_index, name in enumerate(table.fields, 1)
    )
    unquote_exprs = ", ".join(
        f"""CASE WHEN {name} LIKE '"%' THEN replace({name}[2:-2], '""', '"') ELSE {name} END
            AS {name}"""
        for name in table.fields
    )
    nullify_exprs = ", ".join(
        f"CASE WHEN {name} NOT IN ('', 'NA', 'NaN', 'null') THEN {name} END AS {name}"
        for name in table.fields
    )
    has_invalid_number = " OR ".join(
        f"NOT regexp_full_match({name}, '-?[0-9]{{1,9}}([.][0-9]+)?')"
        for name in table.numeric_fields
    )
    integer_exprs = {"days_past_due": "split_part(days_past_due, '.', 1)"}
    cast_exprs = ", ".join(
        f"""CASE WHEN reject_reason IS NULL
            THEN try_cast({integer_exprs.get(name, name)} AS {data_type.simpleString()}) END AS {name}"""
        for name, data_type in table.types.items()
    )
    return f"""
        WITH cells AS (
            SELECT line_id, regexp_full_match(line, '{line_pattern}') AS fits, {extract_exprs} FROM csv_lines
            WHERE table_name = '{table.name}' AND line_no > 1 AND line <> ''
        ),
        texts AS (SELECT * REPLACE ({nullify_exprs}) FROM (SELECT * REPLACE ({unquote_exprs}) FROM cells)),
        judged AS (
            SELECT *, CASE WHEN NOT fits THEN 'shape' WHEN {has_invalid_number} THEN 'number' END
                AS reject_reason
            FROM texts
        )
        SELECT line_id, {cast_exprs}, reject_reason FROM judged"""


CSV_SCAN = _parse_csv_sql(LOANS)


def _line_outcome_ctes(table: Table) -> str:
    valid_lines = f"(FROM {table.name}_lines WHERE reject_reason IS NULL)"
    child_rules = (
        f"""WHEN ({table.parent.key} IN (
                SELECT {table.parent.key} FROM {table.parent.name}_fates WHERE fate = 'clean'
            )) IS NOT TRUE THEN 'orphan'
            WHEN {table.money} IS NULL THEN 'null_money'"""
        if table.parent
        else ""
    )
    return f"""
        {table.name}_lines AS ({_parse_csv_sql(table)}),
        {table.name}_fates AS (
            SELECT *, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN line_id NOT IN (SELECT line_id {first_row_per_key(table.key, valid_lines, "line_id")})
                    THEN 'duplicate'
                {child_rules} ELSE 'clean' END AS fate
            FROM {table.name}_lines
        )"""


CLEAN_CSV_BOOK = f"WITH {','.join(map(_line_outcome_ctes, TABLES))}" + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, count(*) AS data_lines,
        count(*) FILTER (fate = 'rejected') AS rejected_lines,
        count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
        count(*) FILTER (fate = 'orphan') AS orphan_rows,
        count(*) FILTER (fate = 'null_money') AS null_money_rows,
        count(*) FILTER (fate = 'clean') AS clean_rows,
        {money(amount, "fate = 'clean'")} AS clean_money
    FROM {table.name}_fates"""
    for table, amount in zip(TABLES, ("0", "principal_amount", "abs(amount_paid)"))
)

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS missing,
        count(*) FILTER (v < 0) AS negative, count(*) FILTER (v = 0) AS zero,
        count(*) FILTER ({name == "credit_score"} AND v NOT BETWEEN 300 AND 900) AS out_of_range,
        count(DISTINCT v) AS distinct_values, min(v)::DOUBLE AS min_value,
        max(v)::DOUBLE AS max_value, median(v::DOUBLE) AS median_value
    FROM (SELECT {known(name)} AS v FROM {table.name}_raw)"""
    for table in TABLES
    for name in table.numeric_fields
)


def _duplicate_conflicts_sql(table: Table) -> str:
    column_exprs = {
        name: known(name) if name in table.numeric_fields else name
        for name in table.fields
    }
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{expr}]) > 1 THEN '{name}' END"
        for name, expr in column_exprs.items()
    )
    return f"""
        SELECT '{table.name}' AS table_name, {table.key} AS record_id, count(*) AS copies,
            min(ingest_seq) AS kept_seq,
            count(DISTINCT row({", ".join(column_exprs.values())})) AS versions,
            concat_ws(',', {conflict_exprs}) AS differing_columns
        FROM {table.name}_raw GROUP BY {table.key} HAVING count(*) > 1"""


DUPLICATE_CONFLICTS = " UNION ALL ".join(map(_duplicate_conflicts_sql, TABLES))

STRICT_DATE_GATE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(parsed) AS valid_rows,
        count(*) - count(written) AS missing_rows, count(*) FILTER (bad) AS invalid_rows,
        min(ingest_seq) FILTER (bad) AS first_bad_seq,
        arg_min(written, ingest_seq) FILTER (bad) AS first_bad_text,
        count(*) FILTER (bad) = 0 AS passed
    FROM (
        SELECT ingest_seq, {table.date} AS written, {day(table.date)} AS parsed,
            written IS NOT NULL AND parsed IS NULL AS bad
        FROM {table.name}_raw
    )""" for table in TABLES)


def folded(text: str) -> str:
    return f"translate(trim({text}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


ORPHAN_KEYS = with_book_ctes(" UNION ALL ".join(f"""
        SELECT '{t.name}' AS table_name, parent_id,
            CASE WHEN parent_id IS NULL THEN 'null_key'
                WHEN parent_id IN (SELECT {t.parent.key} FROM {t.parent.name}_raw)
                    THEN 'parent_removed'
                WHEN {folded("parent_id")} IN (SELECT {folded(t.parent.key)} FROM {t.parent.name})
                    THEN 'near_match'
                ELSE 'unknown' END AS cause,
            orphan_rows, amount
        FROM (
            SELECT {t.parent.key} AS parent_id, count(*) AS orphan_rows, {money(t.money)} AS amount
            FROM {_orphans(t)} GROUP BY ALL
        )""" for t in (LOANS, REPAYMENTS)))

TIMELINE_VIOLATIONS = with_book_ctes(
    " UNION ALL ".join(
        f"""SELECT '{violation}' AS violation, ingest_seq, {key} AS record_id,
            date_diff('day', {earlier_date}, {later_date})::INT AS days_off
        FROM {source_table} WHERE {earlier_date} < {later_date}"""
        for violation, source_table, key, earlier_date, later_date in (
            (
                "loan_before_onboarding",
                "facts",
                "loan_id",
                "disbursement_date",
                "onboarding_date",
            ),
            (
                "loan_in_future",
                "facts",
                "loan_id",
                "DATE '2026-07-01'",
                "disbursement_date",
            ),
            (
                "payment_before_disbursement",
                "paid",
                "transaction_id",
                "payment_date",
                LOANS.date,
            ),
            (
                "payment_in_future",
                "paid",
                "transaction_id",
                "DATE '2026-07-01'",
                "payment_date",
            ),
        )
    )
)

SUSPECTED_DOUBLE_POSTINGS = with_book_ctes("""
    SELECT ingest_seq, transaction_id, loan_id, payment_date, amount_paid,
        first_value(transaction_id) OVER (alike ORDER BY ingest_seq) AS original_transaction_id,
        count(*) OVER alike AS group_size
    FROM repayments
    WHERE payment_date IS NOT NULL AND amount_paid > 0
    WINDOW alike AS (PARTITION BY loan_id, payment_date, amount_paid, payment_method)
    QUALIFY row_number() OVER (alike ORDER BY ingest_seq) > 1
""")

LABEL_VARIANTS = f"""
    WITH labels(column_name, label) AS (
        SELECT 'segment', segment FROM customers_raw
        UNION ALL SELECT 'state', state FROM customers_raw
        UNION ALL SELECT 'loan_type', loan_type FROM loans_raw
        UNION ALL SELECT 'loan_status', loan_status FROM loans_raw
        UNION ALL SELECT 'payment_method', payment_method FROM repayments_raw
    )
    SELECT *, first_value(label) OVER spellings AS usual_label,
        first_value(row_count) OVER spellings AS usual_row_count
    FROM (SELECT *, count(*) AS row_count FROM labels WHERE label IS NOT NULL GROUP BY ALL)
    WINDOW spellings AS (PARTITION BY column_name, {folded("label")} ORDER BY row_count DESC, label)
    QUALIFY label <> usual_label
"""

SNAPSHOT_ANOMALIES = with_book_ctes(
    " UNION ALL ".join(
        f"""SELECT b.loan_id, b.snapshot_date, '{anomaly}' AS anomaly,
            a.snapshot_date AS previous_date, a.days_past_due AS previous_dpd, b.days_past_due
        FROM snapshots b JOIN snapshots a ON a.loan_id = b.loan_id
        WHERE {condition} AND a.period = (
            SELECT max(period) FROM snapshots WHERE loan_id = b.loan_id AND period < b.period
        )"""
        for anomaly, condition in {
            "months_missing": "a.period + INTERVAL 1 MONTH < b.period",
            "aged_too_fast": (
                "b.snapshot_date - b.days_past_due < a.snapshot_date - a.days_past_due"
            ),
            "reopened": "a.standing IN ('Closed', 'Written Off') AND b.loan_status = 'Active'",
        }.items()
    ),
    SNAPSHOT_CTES,
)

FEED_HEALTH = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, sent_at::DATE AS delivery_date,
        count(DISTINCT message_id) AS messages, count(*) - count(DISTINCT message_id) AS repeats,
        count(DISTINCT message_id) FILTER (happened < sent_at::DATE) AS late_messages,
        greatest(max(sent_at::DATE - happened), 0)::INT AS longest_delay_days
    FROM (SELECT *, {event_date} AS happened FROM {feed}) GROUP BY ALL"""
    for feed, event_date in (
        ("loan_updates", "changed_at::DATE"),
        ("repayment_feed", day("payment_date")),
    )
)
