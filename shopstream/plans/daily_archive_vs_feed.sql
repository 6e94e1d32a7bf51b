-- Per transaction date: cleaned feed orders and revenue next to the cleaned
-- stream archive, and archive minus feed.
SELECT transaction_date, feed_orders, feed_revenue, archive_orders, archive_revenue,
    archive_orders - feed_orders AS orders_difference,
    archive_revenue - feed_revenue AS revenue_difference
FROM (
    SELECT transaction_date,
        count(CASE WHEN side = 'feed' THEN transaction_id END) AS feed_orders,
        coalesce(CAST(sum(CASE WHEN side = 'feed' THEN CAST(total_amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS feed_revenue,
        count(CASE WHEN side = 'archive' THEN transaction_id END) AS archive_orders,
        coalesce(CAST(sum(CASE WHEN side = 'archive' THEN CAST(total_amount AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS archive_revenue
    FROM (
        SELECT transaction_date, transaction_id, total_amount, 'feed' AS side FROM clean
        UNION ALL
        SELECT transaction_date, transaction_id, total_amount, 'archive' AS side FROM archive_clean
    ) AS both_paths
    GROUP BY transaction_date
) AS per_day
ORDER BY transaction_date NULLS FIRST
