SELECT payment_id, order_id, user_id, total_amount, subject, payment_type, create_time,
       callback_time, payment_ts
FROM payments
