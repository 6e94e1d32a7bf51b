-- The latest cleaned date.
SELECT max(transaction_date) AS latest_transaction_date FROM clean
