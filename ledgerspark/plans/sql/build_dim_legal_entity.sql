q AS (SELECT * FROM dim_entity)
SELECT * FROM q
