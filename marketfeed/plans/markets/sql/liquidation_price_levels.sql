WITH bands AS (
    SELECT asset, trade_day, floor(ln(price) / ln(1.005::DOUBLE))::INT AS band, count(*) AS liquidation_count,
           sum(turnover) AS turnover
    FROM listed_trades
    WHERE is_liquidation
    GROUP BY ALL
)
SELECT asset, trade_day, band, pow(1.005::DOUBLE, band) AS band_low, liquidation_count, turnover,
       turnover / sum(turnover) OVER (PARTITION BY asset, trade_day) AS day_share
FROM bands
