-- Each feed amount and its band.
SELECT total_amount, CASE WHEN total_amount < 50 THEN 'Small' WHEN total_amount < 200 THEN 'Medium' ELSE 'Large' END AS amount_category FROM feed
