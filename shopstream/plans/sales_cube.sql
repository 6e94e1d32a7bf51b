-- Sales by country, category and date, with all subtotals and the grand total.
SELECT customer_country, product_category, transaction_date,
    grouping(customer_country) = 1 AS country_total, grouping(product_category) = 1 AS category_total,
    grouping(transaction_date) = 1 AS date_total,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    count(transaction_id) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM processed GROUP BY CUBE (customer_country, product_category, transaction_date)
