-- Per customer: exact spend and segment.
SELECT customer_id, total_spent,
    CASE WHEN total_spent > 1000 THEN 'VIP' WHEN total_spent > 500 THEN 'Premium' WHEN total_spent > 100 THEN 'Regular' ELSE 'Occasional' END AS customer_segment
FROM (SELECT customer_id, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent FROM clean GROUP BY customer_id) AS spend
