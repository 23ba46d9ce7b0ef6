SELECT *,
       (row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC))::INT AS recency,
       least(count(*) OVER (PARTITION BY symbol), 50)::INT AS result_count
FROM price_predictions
QUALIFY recency <= 50
