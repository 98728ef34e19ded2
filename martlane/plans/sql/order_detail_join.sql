SELECT o.order_id, o.province_id, o.user_id, o.total_amount, o.order_status, o.create_time,
       o.create_ts, o.create_date, o.create_hour, d.detail_id, d.sku_id, d.sku_name, d.sku_num,
       d.order_price, d.split_total_amount, d.split_activity_amount, d.split_coupon_amount
FROM typed_orders o JOIN lines d
  ON o.order_id = d.order_id AND d.line_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000
