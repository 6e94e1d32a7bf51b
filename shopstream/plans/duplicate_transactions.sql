-- Per transaction date: cleaned rows and revenue, and the part that repeats
-- a row already counted (rows equal in every field, the date as its parsed time).
SELECT transaction_date,
    sum(copies) AS clean_rows,
    count(*) AS distinct_rows,
    sum(copies - 1) AS repeated_rows,
    sum(CASE WHEN transaction_id IS NOT NULL THEN copies - 1 ELSE 0 END) AS repeated_orders,
    CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount * copies)
         ELSE CAST(sum(CAST(total_amount AS DECIMAL(18,2)) * copies) AS DOUBLE) END AS revenue,
    CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount * (copies - 1))
         ELSE CAST(sum(CAST(total_amount AS DECIMAL(18,2)) * (copies - 1)) AS DOUBLE) END AS repeated_revenue,
    CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount)
         ELSE CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) END AS deduplicated_revenue
FROM (
    SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
        transaction_timestamp, transaction_date, payment_method, status, customer_country,
        product_category, count(*) AS copies
    FROM clean
    GROUP BY transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
        transaction_timestamp, transaction_date, payment_method, status, customer_country,
        product_category
) AS records
GROUP BY transaction_date
ORDER BY transaction_date NULLS FIRST
