-- Withdraw and add records of user_info over snapshot and feed, in commit order.
WITH feed AS (
    SELECT change_id, any_value(lower(op)) AS type, any_value(before) AS before, any_value(after) AS after
    FROM db_changes WHERE db_name = 'shopdb' AND table_name = 'user_info' GROUP BY change_id
    UNION ALL
    SELECT change_id, lower(op), before, after FROM catalog_snapshot
    WHERE db_name = 'shopdb' AND table_name = 'user_info'
)
SELECT change_id, 1 AS step, true AS is_add, after['id'] AS id, after AS image FROM feed WHERE type IN ('read', 'create')
UNION ALL
SELECT change_id, 1, false, before['id'], before FROM feed WHERE type IN ('update', 'delete')
UNION ALL
SELECT change_id, 2, true, after['id'], after FROM feed WHERE type = 'update'
