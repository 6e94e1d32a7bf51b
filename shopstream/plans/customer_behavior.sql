-- Customer report: totals, recency and segment.
SELECT customer_id, total_orders, total_spent, avg_order_value, first_purchase, last_purchase,
    CAST(date_diff('day', last_purchase, (SELECT max(transaction_date) FROM processed)) AS INTEGER) AS days_since_last_purchase,
    CASE WHEN total_spent > 1000 THEN 'VIP' WHEN total_spent > 500 THEN 'Premium' WHEN total_spent > 100 THEN 'Regular' ELSE 'Occasional' END AS customer_segment
FROM (
    SELECT customer_id, count(transaction_id) AS total_orders, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
        CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value,
        min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
    FROM processed GROUP BY customer_id
) AS totals
