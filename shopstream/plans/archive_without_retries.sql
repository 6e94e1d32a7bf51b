-- Completed messages, one per distinct (payload, record time): a producer
-- retry repeats both, so it is kept once.
SELECT m.transaction_id, m.customer_id, m.product_id, m.quantity, m.unit_price, m.total_amount,
    m.transaction_date, m.payment_method, m.status, m.customer_country, m.product_category,
    m.event_timestamp, m.source, m.is_flash_sale, m.platform, m."timestamp"
FROM messages AS m
JOIN (
    SELECT "partition", "offset" FROM txn_messages
    QUALIFY row_number() OVER (PARTITION BY "value", "timestamp" ORDER BY "partition", "offset") = 1
) AS first_copies ON m."partition" = first_copies."partition" AND m."offset" = first_copies."offset"
WHERE m.status = 'completed'
