SELECT *,
       price * quantity AS turnover,
       trade_time::DATE AS trade_day,
       exchange IN ('Binance', 'bybit', 'okx') AS is_liquidation,
       exchange IN ('kraken', 'coinbase') AS is_spot
FROM typed_trades
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND trade_time IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
