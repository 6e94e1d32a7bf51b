-- The parsed feed.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, transaction_date, payment_method, status, customer_country, product_category FROM feed
