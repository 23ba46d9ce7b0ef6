SELECT symbol, count(*) AS scored_count,
       sqrt(avg((predicted_price - actual) ** 2)) AS rmse,
       avg(abs(predicted_price - actual)) AS mae,
       if(min(actual) < max(actual), 1 - avg((predicted_price - actual) ** 2) / var_pop(actual), NULL) AS r2,
       sqrt(avg((current_price - actual) ** 2)) AS naive_rmse
FROM forecast_outcomes
GROUP BY symbol
