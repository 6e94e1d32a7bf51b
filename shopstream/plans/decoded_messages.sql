-- Every record's payload fields and timestamp.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, transaction_date, payment_method, status, customer_country, product_category, event_timestamp, source, is_flash_sale, platform, "timestamp" FROM messages
