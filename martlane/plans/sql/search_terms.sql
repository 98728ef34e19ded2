SELECT log_id, mid, item AS fullword, ts
FROM pages
WHERE page_id = 'good_list' AND item IS NOT NULL
