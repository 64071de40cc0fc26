-- Mean days past due and the number of active loans of each type, worst first.
WITH means AS (
    SELECT
        loan_type,
        round((20 * sum(days_past_due) DIV nullif(count(days_past_due), 0)) * 0.05, 1) AS mean,
        count(*) AS loan_count
    FROM loans
    WHERE loan_status = 'Active'
    GROUP BY loan_type
)
SELECT
    row_number() OVER (ORDER BY mean DESC NULLS LAST, loan_type NULLS FIRST) AS position,
    loan_type,
    double(mean) AS avg_dpd,
    loan_count
FROM means
ORDER BY position
