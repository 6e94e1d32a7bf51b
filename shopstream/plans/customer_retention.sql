-- Customers and revenue per cohort (week of the first purchase) and week since.
SELECT * FROM (
WITH dated AS (
    SELECT customer_id, total_amount, CAST(date_trunc('week', transaction_date) AS DATE) AS week
    FROM processed WHERE transaction_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(week) AS cohort_week FROM dated GROUP BY customer_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT c.cohort_week, CAST((d.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, s.cohort_size,
    count(DISTINCT d.customer_id) AS active_customers,
    count(DISTINCT d.customer_id) / s.cohort_size AS retention,
    CAST(sum(CAST(d.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dated AS d JOIN cohorts AS c ON c.customer_id = d.customer_id JOIN sizes AS s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, d.week, s.cohort_size
) AS report
