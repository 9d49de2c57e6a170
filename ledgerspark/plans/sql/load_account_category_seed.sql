q AS (SELECT CAST(account_range_start AS INTEGER) AS account_range_start, CAST(account_range_end AS INTEGER) AS account_range_end,
             category, financial_statement FROM account_category_mapping)
SELECT * FROM q
