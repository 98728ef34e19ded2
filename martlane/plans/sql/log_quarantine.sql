-- One row per message: clean when it is a JSON object with a non-empty string
-- common.mid and an integer (or all-digit text) ts.
WITH raw AS (
    SELECT log_id, any_value(line) AS line FROM app_log GROUP BY log_id
),
typed AS (
    SELECT log_id, line,
        CASE WHEN json_type(j, '$.common.mid') = 'VARCHAR' AND length(j ->> '$.common.mid') > 0
             THEN j ->> '$.common.mid' END AS mid,
        CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j ->> '$.ts' AS BIGINT)
             WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j ->> '$.ts', '[0-9]+')
             THEN try_cast(j ->> '$.ts' AS BIGINT) END AS ts
    FROM (SELECT log_id, line, try_cast(line AS JSON) AS j FROM raw)
)
SELECT log_id, (mid IS NULL OR ts IS NULL) AS is_dirty,
       CASE WHEN ts IS NOT NULL THEN mid END AS mid,
       CASE WHEN mid IS NOT NULL THEN ts END AS ts,
       line
FROM typed
