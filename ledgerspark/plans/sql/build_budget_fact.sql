q AS (SELECT * FROM budget_fact)
SELECT * FROM q
