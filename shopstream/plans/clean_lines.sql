-- Cleaned feed rows with their feed file and the calendar date of their date text.
SELECT l.src_file, l.transaction_id, l.customer_id, l.total_amount, d.day
FROM feed_lines AS l JOIN (
    SELECT DISTINCT transaction_date AS text, CAST(timezone('UTC', transaction_timestamp) AS DATE) AS day FROM parsed
) AS d ON d.text IS NOT DISTINCT FROM l.transaction_date
WHERE l.status = 'completed' AND l.total_amount > 0 AND NOT isnan(l.total_amount) AND l.quantity > 0
  AND l.customer_id IS NOT NULL AND l.product_id IS NOT NULL
