-- Cleaned rows with the four feature columns.
SELECT * FROM processed
