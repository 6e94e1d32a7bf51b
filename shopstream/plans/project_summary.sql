-- The seven summary columns of the processed rows.
SELECT transaction_id, customer_id, product_id, total_amount, transaction_date, product_category, amount_category FROM processed
