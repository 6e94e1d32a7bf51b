-- Purchases of one customer that follow each other by at most 30 minutes, by record time.
SELECT customer_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
    count(transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS items_sold,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM (
    SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY "timestamp") AS visit
    FROM (
        SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp") > INTERVAL '30 minutes', true) AS starts
        FROM archive_clean
    ) AS followed
) AS numbered
GROUP BY customer_id, visit
