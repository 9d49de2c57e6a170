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
classed AS (
    SELECT CAST(date_trunc('month', l.posting_date) AS DATE) AS month, l.company_code, l.reporting_amount AS amount,
           coalesce(l.account_number = '1000', false) AS cash, coalesce(s.category, '') AS category, coalesce(s.financial_statement, '') AS statement,
           EXISTS (SELECT 1 FROM raw_chart_of_accounts c WHERE trim(c.account_number, ' ') = l.account_number
                   AND (c.account_name ILIKE '%depreciation%' OR c.account_name ILIKE '%amortization%')) AS written_off
    FROM ledger l LEFT JOIN account_category_mapping s
      ON CASE WHEN regexp_full_match(l.account_number, '[0-9]+') THEN TRY_CAST(l.account_number AS BIGINT) END BETWEEN s.account_range_start AND s.account_range_end
    WHERE l.posting_date IS NOT NULL
),
flows AS (
    SELECT month, company_code,
           -sum(CASE WHEN statement = 'Income Statement' THEN amount ELSE 0 END) AS net_result,
           sum(CASE WHEN statement = 'Income Statement' AND written_off THEN amount ELSE 0 END) AS depreciation,
           -sum(CASE WHEN category IN ('Current Assets', 'Current Liabilities') AND NOT cash THEN amount ELSE 0 END) AS working_capital,
           -sum(CASE WHEN category = 'Non-Current Assets' THEN amount ELSE 0 END) AS assets,
           -sum(CASE WHEN category IN ('Non-Current Liabilities', 'Equity') THEN amount ELSE 0 END) AS financing,
           sum(CASE WHEN cash THEN amount ELSE 0 END) AS cash_change
    FROM classed GROUP BY ALL
)
SELECT month, company_code, net_result, depreciation, working_capital, net_result + depreciation + working_capital AS operating,
       assets - depreciation AS investing, financing, cash_change - net_result - working_capital - assets - financing AS unexplained,
       cash_change, (SELECT sum(e.cash_change) FROM flows e WHERE e.company_code IS NOT DISTINCT FROM f.company_code AND e.month <= f.month) AS closing_cash
FROM flows f
