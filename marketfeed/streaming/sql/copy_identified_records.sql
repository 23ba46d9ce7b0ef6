SELECT doc ->> '$.id' AS record_id, feed_partition, feed_offset, item
FROM decoded_records
WHERE json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY produced_at DESC, feed_partition DESC, feed_offset DESC) = 1
