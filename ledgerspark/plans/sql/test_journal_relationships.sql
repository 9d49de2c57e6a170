f AS (
    SELECT 'account' AS test, account_id AS value FROM journal_fact
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL)
    UNION ALL
    SELECT 'cost_center', cost_center_id FROM journal_fact
    WHERE cost_center_id IS NOT NULL AND cost_center_id NOT IN (SELECT cost_center_id FROM dim_cc WHERE cost_center_id IS NOT NULL)
    UNION ALL
    SELECT 'entity', entity_id FROM journal_fact
    WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM dim_entity WHERE entity_id IS NOT NULL)
)
SELECT test, value, CAST(count(*) AS BIGINT) AS failing_rows FROM f GROUP BY 1, 2
