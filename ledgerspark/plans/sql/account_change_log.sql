per_run AS (
    SELECT extract_date, account_number,
           arg_max_null(account_name, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_name,
           arg_max_null(account_category, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_category,
           arg_max_null(account_sub_category, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS account_sub_category,
           arg_max_null(financial_statement, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS financial_statement,
           arg_max_null(normal_balance, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS normal_balance,
           arg_max_null(is_active, (updated_at, account_name, account_category, account_sub_category, financial_statement, normal_balance, is_active)) AS is_active,
           max(updated_at) AS updated_at
    FROM raw_chart_of_accounts_extracts GROUP BY 1, 2
),
versions AS (
    SELECT p.* FROM per_run p
    WHERE NOT EXISTS (
        SELECT 1 FROM per_run q
        WHERE q.account_number = p.account_number AND q.extract_date < p.extract_date AND q.updated_at >= p.updated_at
    )
),
hist AS (
    SELECT v.account_number, v.account_name, v.account_category, v.account_sub_category, v.financial_statement,
           v.normal_balance, v.is_active, v.updated_at,
           md5(v.account_number || '|' || strftime(v.updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
           v.updated_at AS valid_from,
           (SELECT min(w.updated_at) FROM versions w WHERE w.account_number = v.account_number AND w.updated_at > v.updated_at) AS valid_to
    FROM versions v
)
SELECT n.account_number, n.valid_from AS changed_at, o.account_name AS old_account_name, n.account_name AS new_account_name,
       o.account_category AS old_account_category, n.account_category AS new_account_category,
       o.is_active AS old_is_active, n.is_active AS new_is_active
FROM hist n JOIN hist o ON o.account_number = n.account_number AND o.valid_to = n.valid_from
