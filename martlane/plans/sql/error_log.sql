SELECT log_id, mid, ts,
       CASE WHEN has_start THEN 'start' ELSE 'page' END AS kind,
       CASE WHEN has_start THEN NULL ELSE page_id END AS page_id,
       CASE WHEN json_type(j, '$.error.error_code') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(j ->> '$.error.error_code' AS BIGINT) END AS error_code,
       j ->> '$.error.msg' AS msg
FROM events WHERE has_error
