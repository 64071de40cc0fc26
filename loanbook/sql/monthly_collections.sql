-- Money collected and distinct loans paid in each month; undated payments come first.
WITH per_loan AS (
    SELECT trunc(payment_date, 'month') AS month, loan_id, sum(amount_paid) AS paid
    FROM repayments
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY month NULLS FIRST) AS position,
    substring_index(string(month), '-', 2) AS collection_month,
    double(sum(paid)) AS total_collected,
    count(*) AS loans_touched
FROM per_loan
GROUP BY month
ORDER BY position
