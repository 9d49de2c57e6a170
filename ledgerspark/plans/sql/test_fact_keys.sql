t AS (
    SELECT 'build_journal_fact' AS model, 'journal_entry_id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT journal_entry_id FROM journal_fact WHERE journal_entry_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'build_journal_fact', 'journal_entry_id', 'not_null', (SELECT count(*) FROM journal_fact WHERE journal_entry_id IS NULL)
    UNION ALL SELECT 'build_journal_fact', 'posting_date', 'not_null', (SELECT count(*) FROM journal_fact WHERE posting_date IS NULL)
    UNION ALL SELECT 'build_journal_fact', 'account_id', 'not_null', (SELECT count(*) FROM journal_fact WHERE account_id IS NULL)
    UNION ALL SELECT 'build_invoice_fact', 'invoice_id', 'unique',
           (SELECT count(*) FROM (SELECT invoice_id FROM invoice_fact WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_invoice_fact', 'invoice_id', 'not_null', (SELECT count(*) FROM invoice_fact WHERE invoice_id IS NULL)
    UNION ALL SELECT 'build_invoice_fact', 'invoice_date', 'not_null', (SELECT count(*) FROM invoice_fact WHERE invoice_date IS NULL)
    UNION ALL SELECT 'build_budget_fact', 'budget_line_id', 'unique',
           (SELECT count(*) FROM (SELECT budget_line_id FROM budget_fact WHERE budget_line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_budget_fact', 'budget_line_id', 'not_null', (SELECT count(*) FROM budget_fact WHERE budget_line_id IS NULL)
    UNION ALL SELECT 'build_dim_chart_of_accounts', 'account_id', 'unique',
           (SELECT count(*) FROM (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_dim_chart_of_accounts', 'account_id', 'not_null', (SELECT count(*) FROM dim_accounts WHERE account_id IS NULL)
    UNION ALL SELECT 'build_fiscal_calendar', 'date_key', 'unique',
           (SELECT count(*) FROM (SELECT date_key FROM cal WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_fiscal_calendar', 'date_key', 'not_null', (SELECT count(*) FROM cal WHERE date_key IS NULL)
    UNION ALL SELECT 'build_dim_cost_center', 'cost_center_id', 'unique',
           (SELECT count(*) FROM (SELECT cost_center_id FROM dim_cc WHERE cost_center_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_dim_cost_center', 'cost_center_id', 'not_null', (SELECT count(*) FROM dim_cc WHERE cost_center_id IS NULL)
    UNION ALL SELECT 'build_dim_legal_entity', 'entity_id', 'unique',
           (SELECT count(*) FROM (SELECT entity_id FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'build_dim_legal_entity', 'entity_id', 'not_null', (SELECT count(*) FROM dim_entity WHERE entity_id IS NULL)
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
