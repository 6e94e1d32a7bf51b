-- The topic's records as stored.
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType FROM txn_messages
