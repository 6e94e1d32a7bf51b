-- Country report.
SELECT customer_country, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue, count(transaction_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value
FROM processed GROUP BY customer_country ORDER BY total_revenue DESC, customer_country NULLS FIRST
