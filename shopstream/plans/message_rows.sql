-- Every record of txn_messages decoded into the fifteen payload fields and
-- the record timestamp: a payload that is NULL, not UTF-8 or not a JSON
-- object gives all fields NULL; a wrongly typed value nulls only its field.
SELECT
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.transaction_id') <> 'NULL' THEN json_extract_string(doc, '$.transaction_id') END END AS transaction_id,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.customer_id') <> 'NULL' THEN json_extract_string(doc, '$.customer_id') END END AS customer_id,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.product_id') <> 'NULL' THEN json_extract_string(doc, '$.product_id') END END AS product_id,
    CASE WHEN is_object AND json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
          AND try_cast(json_extract_string(doc, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(doc, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN is_object THEN
        CASE WHEN json_type(doc, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.unit_price') AS DOUBLE)
             WHEN json_type(doc, '$.unit_price') = 'VARCHAR' AND json_extract_string(doc, '$.unit_price') = 'NaN' THEN CAST('NaN' AS DOUBLE)
             WHEN json_type(doc, '$.unit_price') = 'VARCHAR' AND json_extract_string(doc, '$.unit_price') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE)
             WHEN json_type(doc, '$.unit_price') = 'VARCHAR' AND json_extract_string(doc, '$.unit_price') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE)
        END END AS unit_price,
    CASE WHEN is_object THEN
        CASE WHEN json_type(doc, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(doc, '$.total_amount') AS DOUBLE)
             WHEN json_type(doc, '$.total_amount') = 'VARCHAR' AND json_extract_string(doc, '$.total_amount') = 'NaN' THEN CAST('NaN' AS DOUBLE)
             WHEN json_type(doc, '$.total_amount') = 'VARCHAR' AND json_extract_string(doc, '$.total_amount') IN ('Infinity', '+Infinity', '+INF') THEN CAST('Infinity' AS DOUBLE)
             WHEN json_type(doc, '$.total_amount') = 'VARCHAR' AND json_extract_string(doc, '$.total_amount') IN ('-Infinity', '-INF') THEN CAST('-Infinity' AS DOUBLE)
        END END AS total_amount,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.transaction_date') <> 'NULL' THEN json_extract_string(doc, '$.transaction_date') END END AS transaction_date,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.payment_method') <> 'NULL' THEN json_extract_string(doc, '$.payment_method') END END AS payment_method,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.status') <> 'NULL' THEN json_extract_string(doc, '$.status') END END AS status,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.customer_country') <> 'NULL' THEN json_extract_string(doc, '$.customer_country') END END AS customer_country,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.product_category') <> 'NULL' THEN json_extract_string(doc, '$.product_category') END END AS product_category,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.event_timestamp') <> 'NULL' THEN json_extract_string(doc, '$.event_timestamp') END END AS event_timestamp,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.source') <> 'NULL' THEN json_extract_string(doc, '$.source') END END AS source,
    CASE WHEN is_object AND json_type(doc, '$.is_flash_sale') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.is_flash_sale') AS BOOLEAN) END AS is_flash_sale,
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.platform') <> 'NULL' THEN json_extract_string(doc, '$.platform') END END AS platform,
    "timestamp",
    "partition",
    "offset"
FROM (
    SELECT CASE WHEN is_object THEN text END AS doc, is_object, "timestamp", "partition", "offset"
    FROM (
        SELECT text, coalesce(try(json_type(text)) = 'OBJECT', false) AS is_object, "timestamp", "partition", "offset"
        FROM (SELECT try(decode("value")) AS text, "timestamp", "partition", "offset" FROM txn_messages) AS texts
    ) AS checked
) AS records
