, page_events AS (
    SELECT * FROM events WHERE NOT has_start
),
display_elements AS (
    SELECT log_id, mid, ts, is_new, page_id,
           unnest(range(1, len(arr) + 1)) AS ord, unnest(arr) AS e
    FROM (SELECT *, CASE WHEN json_type(j, '$.displays') = 'ARRAY'
                         THEN CAST(json_extract(j, '$.displays') AS JSON[]) END AS arr
          FROM page_events)
),
action_elements AS (
    SELECT log_id, mid, ts, is_new, page_id,
           unnest(range(1, len(arr) + 1)) AS ord, unnest(arr) AS e
    FROM (SELECT *, CASE WHEN json_type(j, '$.actions') = 'ARRAY'
                         THEN CAST(json_extract(j, '$.actions') AS JSON[]) END AS arr
          FROM page_events)
)
