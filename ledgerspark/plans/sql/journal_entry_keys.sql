q AS (
    SELECT journal_number, line_number, company_code,
           md5(concat_ws('-', coalesce(journal_number, '_dbt_utils_surrogate_key_null_'),
                              coalesce(CAST(line_number AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              coalesce(company_code, '_dbt_utils_surrogate_key_null_'))) AS journal_entry_id
    FROM stg_gl
)
SELECT * FROM q
