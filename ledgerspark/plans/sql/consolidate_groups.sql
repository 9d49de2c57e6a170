partners AS (
    SELECT trim(journal_number, ' ') AS journal_number, line_number, trim(company_code, ' ') AS company_code,
           trim(partner_company_code, ' ') AS counterpart_id
    FROM raw_gl_trading_partners
    QUALIFY row_number() OVER (PARTITION BY trim(journal_number, ' '), line_number, trim(company_code, ' ')
        ORDER BY extracted_at DESC, trim(partner_company_code, ' ') NULLS LAST) = 1
),
posted AS (
    SELECT CAST(date_trunc('month', f.posting_date) AS DATE) AS month, f.*, p.counterpart_id
    FROM journal_fact f LEFT JOIN partners p
    ON f.journal_entry_id = md5(concat_ws('-', p.journal_number, CAST(p.line_number AS VARCHAR), p.company_code))
),
grouped AS (
    SELECT p.month, e.consolidation_group, p.financial_statement_line, p.account_category, p.reporting_amount,
           coalesce(p.counterpart_id <> p.entity_id AND o.consolidation_group = e.consolidation_group, false) AS inside
    FROM posted p
    LEFT JOIN dim_entity e ON p.entity_id = e.entity_id
    LEFT JOIN dim_entity o ON p.counterpart_id = o.entity_id
)
SELECT month AS metric_time__month, consolidation_group, financial_statement_line, account_category, sum(reporting_amount) AS combined_amount,
       coalesce(sum(reporting_amount) FILTER (inside), 0) AS eliminated_amount,
       coalesce(sum(reporting_amount) FILTER (NOT inside), 0) AS consolidated_amount
FROM grouped GROUP BY ALL
