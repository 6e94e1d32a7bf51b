-- Transactions assembled from order lines, catalog and shoppers.
SELECT printf('TXN_%08x', o.line_id) AS transaction_id,
    s.customer_id, p.product_id, o.quantity, p.price AS unit_price,
    CAST(round(CAST(p.price AS DECIMAL(24,8)) * o.quantity, 2) AS DOUBLE) AS total_amount,
    strftime(timezone('UTC', o.ordered_at), '%Y-%m-%dT%H:%M:%S.%f') AS transaction_date,
    o.payment_method, o.status, s.country AS customer_country, p.category AS product_category
FROM order_lines AS o
JOIN catalog AS p ON p.product_id = printf('PROD_%03d', o.product_no)
JOIN shoppers AS s ON s.customer_id = printf('CUST_%03d', o.customer_no)
