-- The share of active loans that are overdue in each segment, the unknown segment included.
-- Loans are counted per customer first, so a borrower with very many is one row in the join.
WITH per_customer AS (
    SELECT customer_id, count(loan_id) AS loans, count_if(days_past_due > 0) AS overdue
    FROM loans
    WHERE loan_status = 'Active'
    GROUP BY customer_id
),
totals AS (
    SELECT segment, sum(loans) AS total_loans, sum(overdue) AS delinquent_loans
    FROM per_customer JOIN customers USING (customer_id)
    GROUP BY segment
),
rated AS (
    SELECT *, round((20000 * delinquent_loans DIV nullif(total_loans, 0)) * 0.005, 2) AS rate
    FROM totals
)
SELECT
    row_number() OVER (ORDER BY rate DESC NULLS LAST, segment NULLS FIRST) AS position,
    segment,
    total_loans,
    delinquent_loans,
    double(rate) AS delinquency_rate_pct
FROM rated
ORDER BY position
