latest AS (
    SELECT journal_number, line_number, company_code,
           arg_max_null(debit_amount, (extracted_at, debit_amount, credit_amount)) AS debit_amount,
           arg_max_null(credit_amount, (extracted_at, debit_amount, credit_amount)) AS credit_amount
    FROM stg_gl WHERE journal_number IS NOT NULL GROUP BY 1, 2, 3
),
j AS (
    SELECT journal_number, company_code, CAST(count(*) AS BIGINT) AS line_count,
           CAST(sum(debit_amount) AS DECIMAL(38,2)) AS total_debit, CAST(sum(credit_amount) AS DECIMAL(38,2)) AS total_credit
    FROM latest GROUP BY 1, 2
)
SELECT journal_number, company_code, line_count, total_debit, total_credit,
       CAST(total_debit - total_credit AS DECIMAL(38,2)) AS difference
FROM j WHERE total_debit <> total_credit
