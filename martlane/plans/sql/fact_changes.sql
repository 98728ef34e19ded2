-- Create changes of the shop database, one row per change_id, with typed
-- helpers; ends with the relation "creates".
WITH feed AS (
    SELECT change_id, any_value(captured_at) AS captured_at, any_value(db_name) AS db_name,
           any_value(table_name) AS table_name, any_value(op) AS op, any_value(after) AS after
    FROM db_changes GROUP BY change_id
),
creates AS (
    SELECT change_id, captured_at, table_name, after FROM feed
    WHERE db_name = 'shopdb' AND lower(op) = 'create'
),
orders AS (
    SELECT
        CASE WHEN regexp_full_match(after['id'], '[+-]?[0-9]+') THEN try_cast(after['id'] AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(after['province_id'], '[+-]?[0-9]+') THEN try_cast(after['province_id'] AS BIGINT) END AS province_id,
        CASE WHEN regexp_full_match(after['user_id'], '[+-]?[0-9]+') THEN try_cast(after['user_id'] AS BIGINT) END AS user_id,
        try_cast(after['total_amount'] AS DECIMAL(16,2)) AS total_amount,
        try_cast(after['activity_reduce_amount'] AS DECIMAL(16,2)) AS activity_reduce_amount,
        try_cast(after['coupon_reduce_amount'] AS DECIMAL(16,2)) AS coupon_reduce_amount,
        try_cast(after['original_total_amount'] AS DECIMAL(16,2)) AS original_total_amount,
        try_cast(after['feight_fee'] AS DECIMAL(16,2)) AS feight_fee,
        after['order_status'] AS order_status,
        after['create_time'] AS create_time,
        after['expire_time'] AS expire_time,
        after['operate_time'] AS operate_time,
        CASE WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S')) - 28800000
             WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d')) - 28800000 END AS create_ts
    FROM creates WHERE table_name = 'order_info'
),
typed_orders AS (
    SELECT *,
        strftime(make_timestamp((create_ts + 28800000) * 1000), '%Y-%m-%d') AS create_date,
        strftime(make_timestamp((create_ts + 28800000) * 1000), '%H') AS create_hour
    FROM orders
),
lines AS (
    SELECT
        CASE WHEN regexp_full_match(after['id'], '[+-]?[0-9]+') THEN try_cast(after['id'] AS BIGINT) END AS detail_id,
        CASE WHEN regexp_full_match(after['order_id'], '[+-]?[0-9]+') THEN try_cast(after['order_id'] AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(after['sku_id'], '[+-]?[0-9]+') THEN try_cast(after['sku_id'] AS BIGINT) END AS sku_id,
        after['sku_name'] AS sku_name,
        CASE WHEN regexp_full_match(after['sku_num'], '[+-]?[0-9]+') THEN try_cast(after['sku_num'] AS BIGINT) END AS sku_num,
        try_cast(after['order_price'] AS DECIMAL(16,2)) AS order_price,
        try_cast(after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
        try_cast(after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
        try_cast(after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
        CASE WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S')) - 28800000
             WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d')) - 28800000 END AS line_ts
    FROM creates WHERE table_name = 'order_detail'
),
payments AS (
    SELECT
        CASE WHEN regexp_full_match(after['id'], '[+-]?[0-9]+') THEN try_cast(after['id'] AS BIGINT) END AS payment_id,
        CASE WHEN regexp_full_match(after['order_id'], '[+-]?[0-9]+') THEN try_cast(after['order_id'] AS BIGINT) END AS order_id,
        CASE WHEN regexp_full_match(after['user_id'], '[+-]?[0-9]+') THEN try_cast(after['user_id'] AS BIGINT) END AS user_id,
        try_cast(after['total_amount'] AS DECIMAL(16,2)) AS total_amount,
        after['subject'] AS subject,
        after['payment_type'] AS payment_type,
        after['create_time'] AS create_time,
        after['callback_time'] AS callback_time,
        coalesce(
            CASE WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d %H:%M:%S')) - 28800000
                 WHEN regexp_full_match(after['create_time'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN epoch_ms(try_strptime(after['create_time'], '%Y-%m-%d')) - 28800000 END,
            epoch_ms(captured_at)) AS payment_ts
    FROM creates WHERE table_name = 'payment_info'
)
