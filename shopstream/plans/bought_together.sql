-- Product pairs in the same customer's purchases of one date.
SELECT * FROM (
WITH baskets AS (
    SELECT DISTINCT customer_id, transaction_date, product_id FROM processed WHERE transaction_date IS NOT NULL
), sizes AS (
    SELECT product_id, count(*) AS baskets FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
    FROM baskets AS a JOIN baskets AS b
        ON a.customer_id = b.customer_id AND a.transaction_date = b.transaction_date AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT p.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
    CAST(p.baskets_together AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customer_id, transaction_date FROM baskets) AS d)
        / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs AS p JOIN sizes AS a ON a.product_id = p.product_a JOIN sizes AS b ON b.product_id = p.product_b
) AS report
