-- Archived (completed) records after the batch cleaning rules: positive amount
-- and quantity, ids present, amount not NaN; the date text parsed as strict
-- ISO-8601 (UTC when no zone) and replaced by its UTC calendar date.
SELECT *,
    CAST(CASE
        WHEN NOT regexp_full_match(raw_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') THEN NULL
        WHEN regexp_full_match(raw_date, '.*(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(raw_date AS TIMESTAMPTZ))
        ELSE try_cast(raw_date AS TIMESTAMP)
    END AS DATE) AS transaction_date
FROM (SELECT * EXCLUDE (transaction_date), transaction_date AS raw_date FROM live) AS archived
WHERE total_amount > 0 AND NOT isnan(total_amount) AND quantity > 0
  AND customer_id IS NOT NULL AND product_id IS NOT NULL
