SELECT * FROM price_predictions
