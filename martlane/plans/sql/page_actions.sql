SELECT log_id, CAST(ord AS INTEGER) AS ord, mid, ts, page_id,
       e ->> '$.action_id' AS action_id, e ->> '$.item' AS item, e ->> '$.item_type' AS item_type
FROM action_elements
