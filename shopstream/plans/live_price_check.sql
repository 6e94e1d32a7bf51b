-- Live orders with the product's latest feed price at or before the order's own time.
SELECT o."partition", o."offset", o.product_id, o.purchased_at, o.unit_price, p.price AS last_price, p.at AS last_price_at
FROM (
    SELECT "partition", "offset", product_id, unit_price,
        CASE
            WHEN NOT regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') THEN NULL
            WHEN regexp_full_match(transaction_date, '.*(Z|[+-]\d{2}:\d{2})') THEN try_cast(transaction_date AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_cast(transaction_date AS TIMESTAMP))
        END AS purchased_at
    FROM messages WHERE status = 'completed'
) AS o
ASOF LEFT JOIN (
    SELECT product_id, transaction_timestamp AS at, max(unit_price) AS price
    FROM processed
    WHERE transaction_timestamp IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
    GROUP BY ALL
) AS p ON p.product_id = o.product_id AND p.at <= o.purchased_at
