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
sums AS (
    SELECT month, entity_id, counterpart_id, sum(reporting_amount) AS movement, count(DISTINCT journal_entry_id) AS line_count
    FROM posted WHERE counterpart_id <> entity_id GROUP BY ALL
)
SELECT coalesce(a.month, b.month) AS metric_time__month, coalesce(a.entity_id, b.counterpart_id) AS entity_id,
       coalesce(a.counterpart_id, b.entity_id) AS counterpart_id, coalesce(a.movement, 0) AS movement, coalesce(a.line_count, 0) AS line_count,
       coalesce(b.movement, 0) AS counterpart_movement, coalesce(b.line_count, 0) AS counterpart_line_count,
       coalesce(a.movement, 0) + coalesce(b.movement, 0) AS difference
FROM sums a FULL OUTER JOIN sums b
ON a.entity_id = b.counterpart_id AND a.counterpart_id = b.entity_id AND a.month IS NOT DISTINCT FROM b.month
WHERE coalesce(a.entity_id, b.counterpart_id) IN (SELECT entity_id FROM dim_entity WHERE is_intercompany)
