q AS (SELECT * FROM stg_gl)
SELECT * FROM q
