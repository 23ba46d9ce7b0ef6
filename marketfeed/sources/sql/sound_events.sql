SELECT DISTINCT e.*, r.trade_time, price * quantity AS turnover
FROM trade_events e
JOIN time_readings r USING (time_text)
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND trade_time IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
