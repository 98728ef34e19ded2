SELECT log_id, mid, uid, vc, ch, ar, is_new, ts,
       j ->> '$.start.entry' AS entry,
       CASE WHEN json_type(j, '$.start.loading_time') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.start.loading_time' AS BIGINT) END AS loading_time,
       CASE WHEN json_type(j, '$.start.open_ad_id') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.start.open_ad_id' AS BIGINT) END AS open_ad_id,
       CASE WHEN json_type(j, '$.start.open_ad_ms') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.start.open_ad_ms' AS BIGINT) END AS open_ad_ms,
       CASE WHEN json_type(j, '$.start.open_ad_skip_ms') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.start.open_ad_skip_ms' AS BIGINT) END AS open_ad_skip_ms
FROM events WHERE has_start
