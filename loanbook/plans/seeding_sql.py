"""DuckDB SQL equivalent of `renumber_keys`, the only `seeding` plan without random sampling."""

from loanbook.plans.book_sql import with_book_ctes

RENUMBER_KEYS = with_book_ctes("""
    WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY ingest_seq) AS n FROM customers),
    l AS (SELECT loan_id, customer_id, row_number() OVER (ORDER BY ingest_seq) AS n FROM loans)
    SELECT ingest_seq,
        printf('TXN%07d', row_number() OVER (ORDER BY ingest_seq)) AS new_transaction_id,
        printf('LN%06d', l.n) AS new_loan_id, printf('CUST%05d', c.n) AS new_customer_id
    FROM repayments JOIN l USING (loan_id) JOIN c USING (customer_id)
""")
