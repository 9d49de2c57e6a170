d AS (SELECT DISTINCT posting_date FROM raw_gl_journal_entries WHERE posting_date IS NOT NULL)
SELECT posting_date,
       'FY' || CAST(CASE WHEN month(posting_date) >= 4 THEN year(posting_date) + 1 ELSE year(posting_date) END AS VARCHAR) AS fiscal_year,
       CASE WHEN month(posting_date) IN (4, 5, 6) THEN 'Q1' WHEN month(posting_date) IN (7, 8, 9) THEN 'Q2'
            WHEN month(posting_date) IN (10, 11, 12) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
       CAST(CASE WHEN month(posting_date) >= 4 THEN month(posting_date) - 3 ELSE month(posting_date) + 9 END AS INTEGER) AS fiscal_period,
       strftime(posting_date, '%b %Y') AS fiscal_period_name
FROM d
