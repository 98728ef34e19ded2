SELECT visit_date, mid, log_id, ts, vc, ch, ar, is_new
FROM (
    SELECT *, CAST(make_timestamp((ts + 28800000) * 1000) AS DATE) AS visit_date,
        row_number() OVER (
            PARTITION BY mid, CAST(make_timestamp((ts + 28800000) * 1000) AS DATE)
            ORDER BY ts, log_id) AS rn
    FROM pages
    WHERE last_page_id IS NULL OR last_page_id = ''
)
WHERE rn = 1
