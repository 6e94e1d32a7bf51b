-- Category report.
SELECT product_category, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS category_revenue, count(transaction_id) AS category_orders,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_category_order_value, count(DISTINCT product_id) AS unique_products
FROM processed GROUP BY product_category ORDER BY category_revenue DESC, product_category NULLS FIRST
