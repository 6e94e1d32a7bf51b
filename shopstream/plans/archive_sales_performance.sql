-- Daily sales over the archive after the batch cleaning rules.
SELECT transaction_date, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue, count(transaction_id) AS daily_orders,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM archive_clean
GROUP BY transaction_date ORDER BY transaction_date NULLS FIRST
