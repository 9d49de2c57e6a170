-- Staged tables, dimensions, calendar and facts of the finance model, written
-- as plain SQL common table expressions over the raw extracts.  Used as the
-- prelude of every reference query.
stg_gl AS (
    SELECT trim(journal_number, ' ') AS journal_number, line_number, trim(company_code, ' ') AS company_code,
           posting_date, trim(account_number, ' ') AS account_number, trim(cost_center_code, ' ') AS cost_center_code,
           coalesce(debit_amount, 0)::DECIMAL(18,2) AS debit_amount, coalesce(credit_amount, 0)::DECIMAL(18,2) AS credit_amount,
           translate(trim(currency_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency_code,
           trim(journal_type, ' ') AS journal_type, trim(description, ' ') AS description,
           trim(source_system, ' ') AS source_system, created_at, extracted_at
    FROM raw_gl_journal_entries
),
stg_inv AS (
    SELECT trim(invoice_number, ' ') AS invoice_number, invoice_date, trim(customer_id, ' ') AS customer_id,
           trim(customer_name, ' ') AS customer_name, trim(company_code, ' ') AS company_code,
           trim(revenue_type, ' ') AS revenue_type,
           coalesce(invoice_amount, 0)::DECIMAL(18,2) AS invoice_amount,
           coalesce(discount_amount, 0)::DECIMAL(18,2) AS discount_amount,
           coalesce(return_amount, 0)::DECIMAL(18,2) AS return_amount,
           translate(trim(currency_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency_code,
           trim(payment_terms, ' ') AS payment_terms, created_at, extracted_at
    FROM raw_invoices
),
stg_budget AS (
    SELECT trim(budget_id, ' ') AS budget_id, trim(budget_version, ' ') AS budget_version, fiscal_period_start,
           trim(account_number, ' ') AS account_number, trim(cost_center_code, ' ') AS cost_center_code,
           coalesce(budget_amount, 0)::DECIMAL(18,2) AS budget_amount,
           coalesce(forecast_amount, 0)::DECIMAL(18,2) AS forecast_amount,
           translate(trim(currency_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency_code
    FROM raw_budget
),
stg_fx AS (
    SELECT rate_date,
           translate(trim(from_currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS from_currency,
           translate(trim(to_currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS to_currency,
           exchange_rate,
           translate(trim(rate_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS rate_type
    FROM raw_fx_rates
),
dim_accounts AS (
    SELECT account_number AS account_id, trim(account_number, ' ') AS account_number, trim(account_name, ' ') AS account_name,
           upper(trim(account_category, ' ')) AS account_category, trim(account_sub_category, ' ') AS account_sub_category,
           trim(financial_statement, ' ') AS financial_statement, upper(trim(normal_balance, ' ')) AS normal_balance,
           coalesce(account_number BETWEEN '4000' AND '4999', false) AS is_revenue_account,
           coalesce(account_number BETWEEN '6000' AND '8999', false) AS is_expense_account,
           is_active
    FROM raw_chart_of_accounts WHERE is_active
),
dim_cc AS (
    SELECT trim(cost_center_code, ' ') AS cost_center_id, trim(cost_center_code, ' ') AS cost_center_code,
           trim(cost_center_name, ' ') AS cost_center_name, trim(department, ' ') AS department,
           trim(division, ' ') AS division, trim(business_unit, ' ') AS business_unit,
           trim(cost_center_owner, ' ') AS cost_center_owner
    FROM raw_cost_centers WHERE is_active
),
dim_entity AS (
    SELECT trim(entity_code, ' ') AS entity_id, trim(entity_code, ' ') AS entity_code, trim(entity_name, ' ') AS entity_name,
           trim(entity_country, ' ') AS entity_country,
           translate(trim(entity_currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS entity_currency,
           is_intercompany, trim(consolidation_group, ' ') AS consolidation_group
    FROM raw_legal_entities
),
cal AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS calendar_date,
           'FY' || CAST(CASE WHEN month(d) >= 4 THEN year(d) + 1 ELSE year(d) END AS VARCHAR) AS fiscal_year,
           CASE WHEN month(d) IN (4, 5, 6) THEN 'Q1' WHEN month(d) IN (7, 8, 9) THEN 'Q2'
                WHEN month(d) IN (10, 11, 12) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
           CAST(CASE WHEN month(d) >= 4 THEN month(d) - 3 ELSE month(d) + 9 END AS INTEGER) AS fiscal_period,
           strftime(d, '%b %Y') AS fiscal_period_name
    FROM (SELECT CAST(ts AS DATE) AS d FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-30', INTERVAL 1 DAY) AS g(ts))
),
rates AS (
    SELECT from_currency, rate_date, rate_type, exchange_rate FROM stg_fx
    WHERE to_currency = 'USD' AND day(rate_date) = 1
),
journal_fact AS (
    SELECT md5(concat_ws('-', coalesce(g.journal_number, '_dbt_utils_surrogate_key_null_'),
                              coalesce(CAST(g.line_number AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              coalesce(g.company_code, '_dbt_utils_surrogate_key_null_'))) AS journal_entry_id,
           g.account_number AS account_id, g.cost_center_code AS cost_center_id, g.company_code AS entity_id,
           CAST(year(g.posting_date) * 10000 + month(g.posting_date) * 100 + day(g.posting_date) AS INTEGER) AS date_key,
           g.posting_date, g.debit_amount, g.credit_amount,
           CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) AS net_amount,
           CAST(CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) * coalesce(r.exchange_rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS reporting_amount,
           a.account_name, a.account_number, a.account_category, a.account_sub_category,
           a.financial_statement AS financial_statement_line, a.is_revenue_account, a.is_expense_account,
           c.cost_center_name, c.department, c.division, c.business_unit,
           e.entity_name, e.entity_country,
           k.fiscal_year, k.fiscal_quarter, k.fiscal_period, k.fiscal_period_name,
           g.journal_type, g.source_system, g.created_at, g.extracted_at
    FROM stg_gl g
    LEFT JOIN dim_accounts a ON g.account_number = a.account_id
    LEFT JOIN dim_cc c ON g.cost_center_code = c.cost_center_id
    LEFT JOIN dim_entity e ON g.company_code = e.entity_id
    LEFT JOIN cal k ON CAST(year(g.posting_date) * 10000 + month(g.posting_date) * 100 + day(g.posting_date) AS INTEGER) = k.date_key
    LEFT JOIN rates r ON g.currency_code = r.from_currency AND CAST(date_trunc('month', g.posting_date) AS DATE) = r.rate_date
),
invoice_fact AS (
    SELECT i.invoice_number AS invoice_id, i.invoice_date,
           CAST(year(i.invoice_date) * 10000 + month(i.invoice_date) * 100 + day(i.invoice_date) AS INTEGER) AS date_key,
           i.customer_id, i.customer_name, i.company_code AS entity_id, i.revenue_type,
           i.invoice_amount, i.discount_amount, i.return_amount,
           CAST(i.invoice_amount - i.discount_amount - i.return_amount AS DECIMAL(20,2)) AS net_amount,
           CAST(CAST(i.invoice_amount - i.discount_amount - i.return_amount AS DECIMAL(19,2)) * coalesce(r.exchange_rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS net_amount_usd,
           i.currency_code, i.payment_terms, e.entity_name, e.entity_country,
           k.fiscal_year, k.fiscal_quarter, k.fiscal_period_name, i.created_at, i.extracted_at
    FROM stg_inv i
    LEFT JOIN dim_entity e ON i.company_code = e.entity_id
    LEFT JOIN cal k ON CAST(year(i.invoice_date) * 10000 + month(i.invoice_date) * 100 + day(i.invoice_date) AS INTEGER) = k.date_key
    LEFT JOIN rates r ON i.currency_code = r.from_currency AND CAST(date_trunc('month', i.invoice_date) AS DATE) = r.rate_date
),
budget_fact AS (
    SELECT b.budget_id AS budget_line_id, b.budget_version, b.fiscal_period_start AS budget_date,
           CAST(year(b.fiscal_period_start) * 10000 + month(b.fiscal_period_start) * 100 + day(b.fiscal_period_start) AS INTEGER) AS date_key,
           b.account_number AS account_id, b.cost_center_code AS cost_center_id, b.budget_amount, b.forecast_amount,
           a.account_name, a.account_category, c.cost_center_name, c.division,
           k.fiscal_year, k.fiscal_quarter, k.fiscal_period_name
    FROM stg_budget b
    LEFT JOIN dim_accounts a ON b.account_number = a.account_id
    LEFT JOIN dim_cc c ON b.cost_center_code = c.cost_center_id
    LEFT JOIN cal k ON CAST(year(b.fiscal_period_start) * 10000 + month(b.fiscal_period_start) * 100 + day(b.fiscal_period_start) AS INTEGER) = k.date_key
)
