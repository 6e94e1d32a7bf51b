-- Per-customer totals over processed rows.
SELECT customer_id, count(transaction_id) AS total_orders, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value,
    min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM processed GROUP BY customer_id
