-- Principal and what has come back of it, by customer segment and loan status.
-- Children are summed before each join. That counts a principal once however many payments it has,
-- and makes a pooled loan, or a borrower with very many loans, a single row.
WITH per_loan AS (
    SELECT loan_id, sum(amount_paid) AS paid FROM repayments GROUP BY loan_id
),
per_customer AS (
    SELECT
        customer_id,
        loan_status,
        count(*) AS loans,
        sum(principal_amount) AS principal,
        sum(paid) AS paid
    FROM loans LEFT JOIN per_loan USING (loan_id)
    GROUP BY customer_id, loan_status
)
SELECT
    segment,
    loan_status,
    sum(loans) AS loans,
    double(sum(principal)) AS total_principal,
    double(coalesce(sum(paid), 0)) AS total_repaid
FROM per_customer JOIN customers USING (customer_id)
GROUP BY segment, loan_status;
