-- Every line of txn_json with its feed file, a blank-line flag and the eleven
-- transaction fields parsed the way a permissive JSON reader with a fixed
-- schema does: text that is not a JSON object gives all fields NULL, and a
-- value of the wrong JSON type nulls only its own field.
SELECT
    src_file,
    line,
    is_blank,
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
    CASE WHEN is_object THEN CASE WHEN json_type(doc, '$.product_category') <> 'NULL' THEN json_extract_string(doc, '$.product_category') END END AS product_category
FROM (
    SELECT src_file, line, is_blank, CASE WHEN is_object AND NOT is_blank THEN line END AS doc, is_object AND NOT is_blank AS is_object
    FROM (
        SELECT src_file, line, regexp_full_match(line, '\s*') AS is_blank,
            coalesce(try(json_type(line)) = 'OBJECT', false) AS is_object
        FROM txn_json
        WHERE line IS NOT NULL
    ) AS checked
) AS lines
