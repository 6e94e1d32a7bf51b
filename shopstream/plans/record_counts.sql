-- Feed rows before and after cleaning.
SELECT (SELECT count(*) FROM feed) AS raw_records, (SELECT count(*) FROM clean) AS clean_records
