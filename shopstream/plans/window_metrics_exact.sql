-- Window metrics per category over all completed records, exact distinct customers.
SELECT window_start, window_start + INTERVAL '1 minute' AS window_end, product_category,
    CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount)
         ELSE CAST(sum(try_cast(total_amount AS DECIMAL(18,2))) AS DOUBLE) END AS revenue,
    count(transaction_id) AS order_count,
    CASE WHEN count(total_amount) > 0 THEN
        (CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount)
              ELSE CAST(sum(try_cast(total_amount AS DECIMAL(18,2))) AS DOUBLE) END) / count(total_amount) END AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM (
    SELECT *, time_bucket(INTERVAL '30 seconds', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL '30 seconds' AS window_start
    FROM live, (VALUES (0), (1)) AS shifts(i)
) AS expanded
GROUP BY window_start, product_category
