-- The ten states with the most active exposure that is over 90 days past due.
-- Loans are summed per customer first, so a borrower with very many is one row in the join.
WITH per_customer AS (
    SELECT customer_id, count(loan_id) AS loans, sum(principal_amount) AS principal
    FROM loans
    WHERE loan_status = 'Active' AND days_past_due > 90
    GROUP BY customer_id
),
worst AS (
    SELECT state, sum(loans) AS loans_90plus, sum(principal) AS exposure
    FROM per_customer JOIN customers USING (customer_id)
    GROUP BY state
    ORDER BY exposure DESC, state NULLS FIRST
    LIMIT 10
)
SELECT
    row_number() OVER (ORDER BY exposure DESC, state NULLS FIRST) AS position,
    state,
    loans_90plus,
    double(exposure) AS exposure_90plus
FROM worst
ORDER BY position
