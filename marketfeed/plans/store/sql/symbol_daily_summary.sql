SELECT regexp_extract(trade_partition, '(?s)(.*)#', 1) AS symbol,
       string_split(trade_partition, '#')[-1] AS trade_date,
       count(*) AS trade_count, round(avg(price), 4) AS avg_price, max(price) AS high_price, min(price) AS low_price,
       round(sum(quantity), 4) AS total_volume, round(sum(notional_value), 2) AS total_notional,
       count(*) FILTER (side = 'buy') AS buy_count, count(*) FILTER (side = 'sell') AS sell_count
FROM typed_trades
WHERE contains(trade_partition, '#') AND isfinite(price) AND isfinite(quantity) AND isfinite(notional_value)
GROUP BY trade_partition
