-- Every record in its two one-minute windows sliding every 30 seconds.
SELECT "partition", "offset", "timestamp",
    time_bucket(INTERVAL '30 seconds', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL '30 seconds' AS window_start,
    time_bucket(INTERVAL '30 seconds', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL '30 seconds' + INTERVAL '1 minute' AS window_end
FROM txn_messages, (VALUES (0), (1)) AS shifts(i)
