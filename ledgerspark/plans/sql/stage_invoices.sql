q AS (SELECT * FROM stg_inv)
SELECT * FROM q
