-- Product report.
SELECT product_id, product_category, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
    count(transaction_id) AS times_purchased, count(DISTINCT customer_id) AS unique_customers
FROM processed GROUP BY product_id, product_category
ORDER BY total_revenue DESC, product_id NULLS FIRST, product_category NULLS FIRST
