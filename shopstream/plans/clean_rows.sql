-- Cleaned feed rows: completed, positive amount and quantity, ids present,
-- amount not NaN; the date text parsed as strict ISO-8601 (UTC when no zone)
-- and replaced by its UTC calendar date.
SELECT
    transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
    CAST(ts_utc AS DATE) AS transaction_date,
    payment_method, status, customer_country, product_category,
    timezone('UTC', ts_utc) AS transaction_timestamp,
    ts_utc
FROM (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') THEN NULL
            WHEN regexp_full_match(transaction_date, '.*(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(transaction_date AS TIMESTAMPTZ))
            ELSE try_cast(transaction_date AS TIMESTAMP)
        END AS ts_utc
    FROM feed
    WHERE status = 'completed' AND total_amount > 0 AND quantity > 0
      AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND total_amount IS NOT NULL AND NOT isnan(total_amount)
) AS kept
