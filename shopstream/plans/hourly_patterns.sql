-- Hourly sales report.
SELECT hour_of_day, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS hourly_revenue, count(transaction_id) AS hourly_orders, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value
FROM processed GROUP BY hour_of_day ORDER BY hour_of_day NULLS FIRST
