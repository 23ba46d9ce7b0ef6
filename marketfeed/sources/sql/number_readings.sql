-- The double that each number text of the trades and forecasts spells. Other texts have no row.
SELECT spelling, try_cast(trim(spelling) AS DOUBLE) AS number
FROM (
    SELECT unnest([price, quantity, notional_value]) AS spelling FROM market_trades
    UNION SELECT unnest([current_price, predicted_price]) FROM price_predictions
)
WHERE spelling SIMILAR TO '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'
