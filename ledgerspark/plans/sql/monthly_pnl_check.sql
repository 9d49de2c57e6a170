q AS (
    SELECT fiscal_year, fiscal_period_name,
           CAST(sum(CASE WHEN account_category = 'REVENUE' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS revenue,
           CAST(sum(CASE WHEN account_category = 'COGS' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS cogs,
           CAST(sum(CASE WHEN account_category = 'OPERATING EXPENSE' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS opex
    FROM journal_fact GROUP BY 1, 2
)
SELECT fiscal_year, fiscal_period_name, revenue, cogs, opex,
       CAST(revenue - cogs AS DECIMAL(38,10)) AS gross_profit,
       CAST(revenue - cogs - opex AS DECIMAL(38,10)) AS operating_income
FROM q ORDER BY fiscal_year ASC NULLS LAST, fiscal_period_name ASC NULLS LAST
