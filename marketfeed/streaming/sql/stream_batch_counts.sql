SELECT time_bucket(INTERVAL 30 SECONDS, make_timestamp(epoch_us(produced_at))) AS batch_start,
       count(*) AS record_count, count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (NOT rejected) AS stored_count, count(DISTINCT symbol) AS symbol_count,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM decoded_records
GROUP BY ALL
