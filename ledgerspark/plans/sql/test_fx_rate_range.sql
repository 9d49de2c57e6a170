q AS (
    SELECT * FROM stg_fx WHERE exchange_rate < 0.0001 OR exchange_rate > 1000
)
SELECT * FROM q
