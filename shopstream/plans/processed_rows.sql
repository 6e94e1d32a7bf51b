-- Processed rows: cleaned rows with UTC hour, weekday (1 Sunday .. 7 Saturday),
-- weekend flag and amount band.
SELECT
    transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
    transaction_date, payment_method, status, customer_country, product_category,
    transaction_timestamp,
    CAST(hour(ts_utc) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(ts_utc) + 1 AS INTEGER) AS day_of_week,
    coalesce(dayofweek(ts_utc) + 1 IN (1, 7), false) AS is_weekend,
    CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium' ELSE 'Large' END AS amount_category
FROM clean
