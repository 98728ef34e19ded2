SELECT 'error' AS topic, log_id, CAST(NULL AS INTEGER) AS ord, mid, ts, is_new,
       CASE WHEN has_start THEN NULL ELSE page_id END AS page_id, item, item_type,
       CAST(NULL AS VARCHAR) AS action_id
FROM events WHERE has_error
UNION ALL
SELECT 'start', log_id, NULL, mid, ts, is_new, NULL, item, item_type, NULL FROM events WHERE has_start
UNION ALL
SELECT 'page', log_id, NULL, mid, ts, is_new, page_id, item, item_type, NULL FROM events WHERE NOT has_start
UNION ALL
SELECT 'display', log_id, CAST(ord AS INTEGER), mid, ts, is_new, page_id, e ->> '$.item', e ->> '$.item_type', NULL
FROM display_elements
UNION ALL
SELECT 'action', log_id, CAST(ord AS INTEGER), mid, ts, is_new, page_id, e ->> '$.item', e ->> '$.item_type',
       e ->> '$.action_id'
FROM action_elements
