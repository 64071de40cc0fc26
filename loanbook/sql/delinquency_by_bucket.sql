-- Active loans, exposure and mean size in each occupied days-past-due bucket.
WITH banded AS (
    SELECT
        principal_amount,
        days_past_due,
        -- The bucket labels; unknown days past due fall through to the last.
        CASE
            WHEN days_past_due <= 0 THEN '0 - Current'
            WHEN days_past_due <= 30 THEN '1-30 DPD'
            WHEN days_past_due <= 60 THEN '31-60 DPD'
            WHEN days_past_due <= 90 THEN '61-90 DPD'
            ELSE '90+ DPD'
        END AS dpd_bucket
    FROM loans
    WHERE loan_status = 'Active'
),
totals AS (
    SELECT
        dpd_bucket,
        min(days_past_due) AS least_dpd,
        count(*) AS loan_count,
        sum(principal_amount) AS exposure
    FROM banded
    GROUP BY dpd_bucket
)
SELECT
    row_number() OVER (ORDER BY least_dpd NULLS FIRST) AS position,
    dpd_bucket,
    loan_count,
    double(exposure) AS total_exposure,
    double(round((200 * exposure DIV loan_count) * 0.005, 2)) AS avg_loan_size
FROM totals
ORDER BY position
