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
closing AS (
    SELECT from_currency, exchange_rate FROM stg_fx
    WHERE to_currency = 'USD' AND rate_type = 'SPOT' AND exchange_rate IS NOT NULL AND rate_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY from_currency ORDER BY rate_date DESC, exchange_rate) = 1
),
balances AS (
    SELECT company_code, account_number, currency_code, sum(net_amount) AS balance, sum(reporting_amount) AS carrying_amount
    FROM ledger
    WHERE posting_date <= DATE '2025-12-31' AND currency_code <> 'USD'
      AND account_number IN (SELECT account_id FROM dim_accounts WHERE account_category IN ('CURRENT ASSETS', 'CURRENT LIABILITIES'))
    GROUP BY ALL
)
SELECT b.*, c.exchange_rate AS closing_rate, CAST(balance AS DECIMAL(19,2)) * c.exchange_rate AS revalued_amount,
       CAST(balance AS DECIMAL(19,2)) * c.exchange_rate - carrying_amount AS unrealised_gain
FROM balances b LEFT JOIN closing c ON b.currency_code = c.from_currency
