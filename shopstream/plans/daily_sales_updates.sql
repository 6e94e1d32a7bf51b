-- Per feed file and date with cleaned rows in it: the date's sales over this file and all before it.
SELECT f.src_file, f.day AS transaction_date,
    CAST(sum(CAST(c.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue, count(c.transaction_id) AS daily_orders,
    CAST(sum(CAST(c.total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value,
    count(DISTINCT c.customer_id) AS unique_customers
FROM (SELECT DISTINCT src_file, day FROM clean_lines) AS f
JOIN clean_lines AS c ON c.day IS NOT DISTINCT FROM f.day AND c.src_file <= f.src_file
GROUP BY f.src_file, f.day
