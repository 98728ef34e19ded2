-- Clean log messages with the first-day new-visitor correction, one row per log_id.
-- Shared prefix of the traffic statements; ends with the relation "events".
WITH raw AS (
    SELECT log_id, any_value(line) AS line FROM app_log GROUP BY log_id
),
parsed AS (
    SELECT log_id, try_cast(line AS JSON) AS j FROM raw
),
typed AS (
    SELECT
        log_id, j,
        CASE WHEN json_type(j, '$.common.mid') = 'VARCHAR' AND length(j ->> '$.common.mid') > 0
             THEN j ->> '$.common.mid' END AS mid,
        CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.ts' AS BIGINT)
             WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j ->> '$.ts', '[0-9]+')
             THEN try_cast(j ->> '$.ts' AS BIGINT) END AS ts
    FROM parsed
),
clean AS (
    SELECT
        log_id, mid, ts, j,
        coalesce(json_type(j, '$.error'), 'NULL') <> 'NULL' AS has_error,
        j ->> '$.common.uid' AS uid,
        j ->> '$.common.vc' AS vc,
        j ->> '$.common.ch' AS ch,
        j ->> '$.common.ar' AS ar,
        j ->> '$.common.is_new' AS claimed,
        coalesce(json_type(j, '$.start'), 'NULL') <> 'NULL' AS has_start,
        json_type(j, '$.page') = 'OBJECT' AS page_is_object,
        j ->> '$.page.page_id' AS page_id,
        j ->> '$.page.last_page_id' AS last_page_id,
        j ->> '$.page.item' AS item,
        j ->> '$.page.item_type' AS item_type,
        CASE WHEN json_type(j, '$.page.during_time') IN ('UBIGINT', 'BIGINT')
             THEN try_cast(j ->> '$.page.during_time' AS BIGINT) END AS during_time
    FROM typed
    WHERE mid IS NOT NULL AND ts IS NOT NULL
),
firsts AS (
    SELECT *,
        first_value(claimed) OVER (PARTITION BY mid ORDER BY ts, log_id) AS first_claim,
        first_value(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS first_ts
    FROM clean
),
events AS (
    SELECT * EXCLUDE (first_claim, first_ts),
        CASE WHEN claimed = '1' THEN
            CASE WHEN CAST(make_timestamp((ts + 28800000) * 1000) AS DATE) =
                      CAST(make_timestamp((first_ts + 28800000) * 1000) AS DATE)
                           - CASE WHEN first_claim = '1' THEN 0 ELSE 1 END
                 THEN '1' ELSE '0' END
        ELSE claimed END AS is_new
    FROM firsts
),
pages AS (
    SELECT log_id, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type,
           during_time, ts
    FROM events
    WHERE NOT has_start AND page_is_object AND page_id IS NOT NULL
)
