SELECT log_id, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type,
       during_time, ts, make_timestamp(ts * 1000) AS event_time
FROM pages
