-- Live revenue per hour and category against the history's revenue of that hour per date.
SELECT * FROM (
WITH live_hours AS (
    SELECT time_bucket(INTERVAL '1 hour', "timestamp") AS hour_start, product_category,
        CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS live_revenue, count(transaction_id) AS live_orders
    FROM archive_clean GROUP BY ALL
), history AS (
    SELECT hour_of_day, product_category, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM processed WHERE transaction_date IS NOT NULL GROUP BY ALL
), days AS (
    SELECT count(DISTINCT transaction_date) AS n FROM processed
), compared AS (
    SELECT l.*, CASE WHEN d.n > 0 THEN coalesce(h.revenue, 0.0) / d.n END AS usual_revenue
    FROM live_hours AS l CROSS JOIN days AS d LEFT JOIN history AS h
        ON h.hour_of_day = hour(timezone('UTC', l.hour_start)) AND h.product_category IS NOT DISTINCT FROM l.product_category
)
SELECT *, CASE WHEN usual_revenue <> 0 THEN live_revenue / usual_revenue END AS revenue_ratio FROM compared
) AS report
