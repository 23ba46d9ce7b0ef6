WITH neighbours AS (
    SELECT venue, received_at AS gap_start, lead(received_at) OVER (PARTITION BY venue ORDER BY received_at) AS gap_end
    FROM venue_messages
), gaps AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM neighbours WHERE gap_seconds > 120
)
SELECT g.*, count(m.msg_id) AS other_messages
FROM gaps g
LEFT JOIN venue_messages m ON m.received_at > g.gap_start AND m.received_at < g.gap_end
GROUP BY ALL
