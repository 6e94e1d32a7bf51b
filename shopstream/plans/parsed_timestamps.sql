-- Every feed row's date text and its strict ISO-8601 parse (UTC when no zone).
SELECT transaction_date,
    CASE
        WHEN NOT regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') THEN NULL
        WHEN regexp_full_match(transaction_date, '.*(Z|[+-]\d{2}:\d{2})') THEN try_cast(transaction_date AS TIMESTAMPTZ)
        ELSE timezone('UTC', try_cast(transaction_date AS TIMESTAMP))
    END AS transaction_timestamp
FROM feed
