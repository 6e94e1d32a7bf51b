-- The parsed feed: one row per non-blank line, the eleven transaction fields.
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
    transaction_date, payment_method, status, customer_country, product_category
FROM feed_lines
WHERE NOT is_blank
