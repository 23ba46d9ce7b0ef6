WITH trades AS (
    SELECT *, coalesce(isfinite(price) AND isfinite(quantity) AND isfinite(notional_value), false) AS has_numbers
    FROM typed_trades
)
SELECT trade_id, 'missing_text' AS fault FROM trades WHERE exchange IS NULL OR symbol IS NULL OR side IS NULL
UNION ALL
SELECT trade_id, 'bad_number' FROM trades WHERE NOT has_numbers
UNION ALL
SELECT trade_id, 'not_positive' FROM trades
WHERE (isfinite(price) AND price <= 0) OR (isfinite(quantity) AND quantity <= 0)
UNION ALL
SELECT trade_id, 'bad_time' FROM trades WHERE trade_time IS NULL
UNION ALL
SELECT trade_id, 'wrong_notional' FROM trades WHERE has_numbers AND abs(notional_value - price * quantity) > 0.01
UNION ALL
SELECT trade_id, 'wrong_partition' FROM trades
WHERE trade_time IS NOT NULL AND trade_partition <> symbol || '#' || left(time_text, 10)
