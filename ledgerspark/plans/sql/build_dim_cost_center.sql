q AS (SELECT * FROM dim_cc)
SELECT * FROM q
