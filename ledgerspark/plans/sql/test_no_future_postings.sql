q AS (
    SELECT journal_entry_id, posting_date, account_id, entity_id, net_amount, reporting_amount, created_at
    FROM journal_fact WHERE posting_date > DATE '2025-12-31'
)
SELECT * FROM q
