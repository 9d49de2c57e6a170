q AS (
    SELECT 'journal_number' AS failed_column, journal_number, line_number, company_code, posting_date, extracted_at
    FROM raw_gl_journal_entries WHERE journal_number IS NULL
    UNION ALL
    SELECT 'posting_date', journal_number, line_number, company_code, posting_date, extracted_at
    FROM raw_gl_journal_entries WHERE posting_date IS NULL
)
SELECT * FROM q
