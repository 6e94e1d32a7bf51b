-- Per arrival day of the feed files: line, record and cleaning counts, late arrivals.
SELECT arrival_date,
    count(DISTINCT src_file) AS files,
    count(*) AS lines,
    count_if(is_blank) AS blank_lines,
    count_if(NOT is_blank AND transaction_id IS NULL AND customer_id IS NULL AND product_id IS NULL
        AND quantity IS NULL AND unit_price IS NULL AND total_amount IS NULL AND transaction_date IS NULL
        AND payment_method IS NULL AND status IS NULL AND customer_country IS NULL
        AND product_category IS NULL) AS empty_records,
    count_if(NOT is_blank) AS records,
    count_if(NOT is_blank AND status = 'completed') AS completed_records,
    count_if(is_clean) AS clean_records,
    count_if(is_clean AND tx_day < arrival_date) AS late_records,
    CAST(max(CASE WHEN is_clean THEN date_diff('day', tx_day, arrival_date) END) AS INTEGER) AS max_lag_days
FROM (
    SELECT *,
        try_cast(regexp_extract(src_file, 'txn-(\d{4}-\d{2}-\d{2})-', 1) AS DATE) AS arrival_date,
        coalesce(NOT is_blank AND status = 'completed' AND total_amount > 0 AND quantity > 0
            AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND total_amount IS NOT NULL AND NOT isnan(total_amount), false) AS is_clean,
        CAST(CASE
            WHEN NOT regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?') THEN NULL
            WHEN regexp_full_match(transaction_date, '.*(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(transaction_date AS TIMESTAMPTZ))
            ELSE try_cast(transaction_date AS TIMESTAMP)
        END AS DATE) AS tx_day
    FROM feed_lines
) AS lines
GROUP BY arrival_date
ORDER BY arrival_date NULLS FIRST
