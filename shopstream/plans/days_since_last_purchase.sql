-- Per customer: last purchase and days to the latest cleaned date.
SELECT customer_id, max(transaction_date) AS last_purchase,
    CAST(date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM clean)) AS INTEGER) AS days_since_last_purchase
FROM clean GROUP BY customer_id
