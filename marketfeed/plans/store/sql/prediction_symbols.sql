SELECT symbol, count(*) AS prediction_count,
       min(predicted_at) AS first_predicted_at,
       max(predicted_at) AS last_predicted_at,
       last(predicted_price ORDER BY predicted_at) AS last_predicted_price
FROM price_predictions
GROUP BY symbol
