SELECT log_id, CAST(ord AS INTEGER) AS ord, mid, ts, page_id,
       e ->> '$.display_type' AS display_type, e ->> '$.item' AS item, e ->> '$.item_type' AS item_type,
       CASE WHEN json_type(e, '$.pos_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(e ->> '$.pos_id' AS INTEGER) END AS pos_id
FROM display_elements
