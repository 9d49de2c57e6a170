q AS (SELECT * FROM stg_budget)
SELECT * FROM q
