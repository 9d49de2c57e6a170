q AS (
    SELECT journal_entry_id, account_id, cost_center_id, entity_id, date_key, posting_date, debit_amount, credit_amount,
           net_amount, reporting_amount, account_name, account_number, account_category, account_sub_category,
           financial_statement_line, is_revenue_account, is_expense_account, cost_center_name, department, division,
           business_unit, entity_name, entity_country, fiscal_year, fiscal_quarter, fiscal_period, fiscal_period_name,
           journal_type, source_system, created_at
    FROM journal_fact
)
SELECT * FROM q
