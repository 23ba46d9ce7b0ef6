WITH totals AS (
    SELECT date_trunc('minute', trade_time) AS minute_start, count(*) AS liquidation_count,
           count(DISTINCT symbol) AS symbol_count, sum(turnover) AS turnover
    FROM sound_trades
    WHERE is_liquidation
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(turnover) OVER past_hour, 0) / 60 AS baseline
    FROM totals
    WINDOW past_hour AS (
        ORDER BY minute_start RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT *, turnover / nullif(baseline, 0) AS stress_ratio
FROM compared
WHERE liquidation_count >= 5 AND turnover > 5 * baseline
