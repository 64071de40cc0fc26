-- All payments as a percentage of all principal; null if nothing was ever paid.
-- Every clean payment belongs to a clean loan, so the two totals need no join.
WITH totals AS (
    SELECT
        (SELECT sum(amount_paid) FROM repayments) AS repaid,
        (SELECT nullif(sum(principal_amount), 0) FROM loans) AS lent
)
SELECT double(round((20000 * repaid DIV lent) * 0.005, 2)) AS portfolio_recovery_rate_pct
FROM totals
