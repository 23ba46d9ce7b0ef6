SELECT t.* REPLACE (p.number AS price, q.number AS quantity, n.number AS notional_value), r.trade_time, r.ts
FROM market_trades t
LEFT JOIN time_readings r ON r.time_text = t.time_text
LEFT JOIN number_readings p ON p.spelling = t.price
LEFT JOIN number_readings q ON q.spelling = t.quantity
LEFT JOIN number_readings n ON n.spelling = t.notional_value
