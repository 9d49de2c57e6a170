q AS (
    SELECT invoice_id, invoice_date, date_key, customer_id, customer_name, entity_id, revenue_type, invoice_amount,
           discount_amount, return_amount, net_amount, net_amount_usd, currency_code, payment_terms, entity_name,
           entity_country, fiscal_year, fiscal_quarter, fiscal_period_name, created_at
    FROM invoice_fact
)
SELECT * FROM q
