-- Feed rows with an amount above 0 (NaN included).
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, transaction_date, payment_method, status, customer_country, product_category FROM feed WHERE total_amount > 0
