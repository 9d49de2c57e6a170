one_rate AS (
    SELECT from_currency, rate_date,
           arg_min_null(exchange_rate, (rate_type, exchange_rate IS NULL, exchange_rate)) AS exchange_rate
    FROM rates GROUP BY from_currency, rate_date
),
lines AS (
    SELECT concat_ws('|', coalesce(g.journal_number, '?'), coalesce(CAST(g.line_number AS VARCHAR), '?'), coalesce(g.company_code, '?')) AS line,
           g.company_code, g.account_number, g.posting_date, g.currency_code, g.extracted_at,
           CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) AS net_amount,
           CAST(CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) * coalesce(r.exchange_rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS reporting_amount
    FROM stg_gl g
    LEFT JOIN one_rate r ON g.currency_code = r.from_currency AND CAST(date_trunc('month', g.posting_date) AS DATE) = r.rate_date
),
ledger AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY extracted_at DESC NULLS LAST, posting_date DESC NULLS LAST,
        account_number DESC NULLS LAST, currency_code DESC NULLS LAST, net_amount DESC NULLS LAST) = 1
),
per_run AS (
    SELECT extract_date, account_number,
           arg_max_null(account_name, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_name,
           arg_max_null(account_category, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_category,
           arg_max_null(account_sub_category, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_sub_category,
           arg_max_null(financial_statement, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS financial_statement,
           arg_max_null(normal_balance, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS normal_balance,
           arg_max_null(is_active, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS is_active,
           max(updated_at) AS updated_at
    FROM raw_chart_of_accounts_extracts GROUP BY 1, 2
),
versions AS (
    SELECT p.* FROM per_run p
    WHERE NOT EXISTS (
        SELECT 1 FROM per_run q
        WHERE q.account_number = p.account_number AND q.extract_date < p.extract_date AND q.updated_at >= p.updated_at
    )
),
hist AS (
    SELECT v.account_number, v.account_name, v.account_category, v.account_sub_category, v.financial_statement,
           v.normal_balance, v.is_active, v.updated_at,
           md5(v.account_number || '|' || strftime(v.updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           v.updated_at AS valid_from,
           (SELECT min(w.updated_at) FROM versions w WHERE w.account_number = v.account_number AND w.updated_at > v.updated_at) AS valid_to
    FROM versions v
),
chart_groups AS (
    SELECT account_number, valid_from, valid_to, upper(trim(account_category, ' ')) AS category, trim(account_sub_category, ' ') AS sub_category FROM hist
),
dated AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, posting_date, account_number, reporting_amount AS amount
    FROM ledger WHERE posting_date IS NOT NULL
),
sides AS (
    SELECT d.month, g.category, g.sub_category, d.amount AS posted, 0 AS today
    FROM dated d LEFT JOIN chart_groups g ON d.account_number = g.account_number
     AND g.valid_from < d.posting_date + INTERVAL 1 DAY AND (g.valid_to IS NULL OR g.valid_to >= d.posting_date + INTERVAL 1 DAY)
    UNION ALL
    SELECT d.month, g.category, g.sub_category, 0, d.amount
    FROM dated d LEFT JOIN chart_groups g ON d.account_number = g.account_number AND g.valid_to IS NULL
)
SELECT month, category AS account_category, sub_category AS account_sub_category, sum(posted) AS amount_as_posted, sum(today) AS amount_today,
       sum(today) - sum(posted) AS change
FROM sides GROUP BY ALL
