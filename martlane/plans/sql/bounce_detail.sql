SELECT log_id, mid, ts, vc, ch, ar, is_new
FROM (
    SELECT *,
        (last_page_id IS NULL OR last_page_id = '') AS entry,
        lead(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_ts,
        lead(last_page_id IS NULL OR last_page_id = '') OVER (PARTITION BY mid ORDER BY ts, log_id) AS next_entry
    FROM pages
)
WHERE entry AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_entry)
