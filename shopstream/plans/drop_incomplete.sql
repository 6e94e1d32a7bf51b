-- Feed rows with both ids and a usable amount.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, transaction_date, payment_method, status, customer_country, product_category FROM feed
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)
