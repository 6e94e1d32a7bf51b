-- Per topic partition: records, producer retries (same payload and record
-- time as the record at the previous offset), and the completed orders and
-- revenue those retries repeat.
SELECT "partition",
    count(*) AS records,
    count_if(is_retry) AS retried_records,
    count(CASE WHEN is_retry AND status = 'completed' THEN transaction_id END) AS retried_orders,
    coalesce(
        CASE WHEN count_if(is_retry AND status = 'completed' AND (isnan(total_amount) OR isinf(total_amount))) > 0
             THEN sum(CASE WHEN is_retry AND status = 'completed' THEN total_amount END)
             ELSE CAST(sum(CASE WHEN is_retry AND status = 'completed' THEN try_cast(total_amount AS DECIMAL(18,2)) END) AS DOUBLE) END,
        0.0) AS retried_revenue,
    min("offset") AS first_offset,
    max("offset") AS last_offset
FROM (
    SELECT t."partition", t."offset",
        coalesce(t.previous_offset = t."offset" - 1
                 AND t.previous_value IS NOT DISTINCT FROM t."value"
                 AND t.previous_timestamp = t."timestamp", false) AS is_retry,
        m.status, m.transaction_id, m.total_amount
    FROM (
        SELECT "partition", "offset", "value", "timestamp",
            lag("offset") OVER w AS previous_offset,
            lag("value") OVER w AS previous_value,
            lag("timestamp") OVER w AS previous_timestamp
        FROM txn_messages
        WINDOW w AS (PARTITION BY "partition" ORDER BY "offset")
    ) AS t
    JOIN messages AS m ON m."partition" = t."partition" AND m."offset" = t."offset"
) AS flagged
GROUP BY "partition"
ORDER BY "partition"
