-- The processed table.
SELECT * FROM processed
