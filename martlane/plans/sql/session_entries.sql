SELECT log_id, mid, ts, page_id, vc, ch, ar, is_new
FROM pages
WHERE last_page_id IS NULL OR last_page_id = ''
