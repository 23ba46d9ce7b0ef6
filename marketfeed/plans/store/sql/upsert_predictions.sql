SELECT symbol, time_text, predicted_at, current_price, predicted_price, predicted_in_minutes, exchange
FROM price_predictions
WHERE time_text IS NOT NULL
QUALIFY predicted_at = max(predicted_at) OVER (PARTITION BY symbol, time_text)
