-- Measure rows of the visitor statistics; WINDOW_MS and OFFSET_MS are substituted.
, uniques AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mid, CAST(make_timestamp((ts + 28800000) * 1000) AS DATE)
            ORDER BY ts, log_id) AS rn
        FROM pages WHERE last_page_id IS NULL OR last_page_id = ''
    ) WHERE rn = 1
),
bounces AS (
    SELECT * FROM (
        SELECT *,
            (last_page_id IS NULL OR last_page_id = '') AS entry,
            lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_ts,
            lead(last_page_id IS NULL OR last_page_id = '') OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_entry
        FROM pages
    ) WHERE entry AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_entry)
),
measures AS (
    SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv,
           CASE WHEN last_page_id IS NULL OR last_page_id = '' THEN 1 ELSE 0 END AS sv,
           0 AS uj, coalesce(during_time, 0) AS dur
    FROM pages
    UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM uniques
    UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM bounces
),
windowed AS (
    SELECT *, ts - ((ts + OFFSET_MS) % WINDOW_MS + WINDOW_MS) % WINDOW_MS AS ws FROM measures
)
SELECT
    strftime(make_timestamp((ws + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(make_timestamp((ws + WINDOW_MS + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
    vc, ch, ar, is_new,
    CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
    CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct,
    CAST(sum(dur) AS BIGINT) AS dur_sum, min(ts) AS ts
FROM windowed
GROUP BY ws, vc, ch, ar, is_new
