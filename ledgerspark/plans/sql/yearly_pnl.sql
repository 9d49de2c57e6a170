j AS (
    SELECT CAST(date_trunc('year', posting_date) AS DATE) AS t,
           CAST(sum(CASE WHEN account_category = 'COGS' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS cogs,
           CAST(sum(CASE WHEN account_category = 'OPERATING EXPENSE' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS opex,
           CAST(sum(CASE WHEN account_name ILIKE '%depreciation%' OR account_name ILIKE '%amortization%' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS da,
           CAST(sum(CASE WHEN financial_statement_line = 'Income Statement' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS ni
    FROM journal_fact GROUP BY 1
),
i AS (
    SELECT CAST(date_trunc('year', invoice_date) AS DATE) AS t, CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS net_revenue
    FROM invoice_fact GROUP BY 1
),
x AS (
    SELECT coalesce(i.t, j.t) AS t, i.net_revenue, j.cogs, j.opex, j.da, j.ni
    FROM i FULL OUTER JOIN j ON i.t IS NOT DISTINCT FROM j.t
)
SELECT t AS metric_time__year, net_revenue, cogs,
       CAST(net_revenue - cogs AS DECIMAL(38,10)) AS gross_profit,
       CASE WHEN CAST(net_revenue AS DOUBLE) <> 0 THEN CAST(net_revenue - cogs AS DOUBLE) * 100.0 / CAST(net_revenue AS DOUBLE) END AS gross_margin_pct,
       opex AS operating_expenses,
       CAST(net_revenue - cogs - opex AS DECIMAL(38,10)) AS operating_income,
       da AS depreciation_amortization,
       CAST(net_revenue - cogs - opex + da AS DECIMAL(38,10)) AS ebitda,
       ni AS net_income
FROM x
