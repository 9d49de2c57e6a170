q AS (SELECT * FROM dim_accounts)
SELECT * FROM q
