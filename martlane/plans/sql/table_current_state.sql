-- Latest image per order id over snapshot and feed; a deciding delete removes the key.
WITH changes AS (
    SELECT change_id, lower(op) AS type, before, after FROM (
        SELECT change_id, any_value(op) AS op, any_value(before) AS before, any_value(after) AS after
        FROM db_changes
        WHERE db_name = 'shopdb' AND table_name = 'order_info'
        GROUP BY change_id
    )
    UNION ALL
    SELECT change_id, lower(op), before, after FROM catalog_snapshot
    WHERE db_name = 'shopdb' AND table_name = 'order_info'
),
keyed AS (
    SELECT CASE WHEN type = 'delete' THEN before['id'] ELSE after['id'] END AS id, *
    FROM changes
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn
    FROM keyed WHERE id IS NOT NULL
)
SELECT id, change_id, after AS image FROM ranked WHERE rn = 1 AND type <> 'delete'
