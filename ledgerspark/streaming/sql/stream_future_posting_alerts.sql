q AS (
    SELECT trim(journal_number, ' ') AS journal_number, line_number, trim(company_code, ' ') AS company_code, posting_date,
           extracted_at, CAST(datediff('day', CAST(extracted_at AS DATE), posting_date) AS INTEGER) AS days_ahead
    FROM raw_gl_journal_entries WHERE posting_date > CAST(extracted_at AS DATE)
)
SELECT * FROM q
