WITH per_key AS (
    SELECT date_trunc('hour', produced_at AT TIME ZONE 'UTC') AS hour_start, feed_partition, record_key, count(*) AS n
    FROM trade_feed
    GROUP BY ALL
)
SELECT hour_start, feed_partition, sum(n)::BIGINT AS record_count, count(record_key) AS key_count,
       first(record_key ORDER BY n DESC, record_key NULLS FIRST) AS top_key, max(n) / sum(n) AS top_key_share,
       sum(n) / sum(sum(n)) OVER (PARTITION BY hour_start) AS hour_share
FROM per_key
GROUP BY hour_start, feed_partition
