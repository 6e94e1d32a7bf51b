-- Archived rows with a transaction id.
SELECT count(transaction_id) AS total_transaction FROM live
