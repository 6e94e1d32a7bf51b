-- Per report: rows and money total; every money total is the processed revenue.
SELECT report, row_count, revenue FROM (
    SELECT 'sales_performance' AS report, (SELECT count(DISTINCT transaction_date) + max(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) FROM processed) AS row_count
    UNION ALL SELECT 'customer_behavior', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM processed) AS k)
    UNION ALL SELECT 'product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category FROM processed) AS k)
    UNION ALL SELECT 'hourly_patterns', (SELECT count(*) FROM (SELECT DISTINCT hour_of_day FROM processed) AS k)
    UNION ALL SELECT 'country_analysis', (SELECT count(*) FROM (SELECT DISTINCT customer_country FROM processed) AS k)
    UNION ALL SELECT 'category_analysis', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM processed) AS k)
) AS counts, (SELECT CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM processed) AS total
