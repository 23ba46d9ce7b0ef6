WITH both_sides AS (
    SELECT *, false AS is_live FROM training_features
    UNION ALL BY NAME SELECT *, true AS is_live FROM scoring_features
), bins AS (
    SELECT feature, sign(amount) AS direction, floor(ln(nullif(abs(amount), 0))) AS magnitude,
           count(*) FILTER (NOT is_live) AS training, count(*) FILTER (is_live) AS live
    FROM both_sides
    UNPIVOT (amount FOR feature IN (
        price, quantity, notional_value, price_lag_1, price_lag_3, price_lag_5, price_change_1, price_change_3,
        rolling_avg_5, rolling_avg_10, rolling_vol_5, volatility_5, side_numeric
    ))
    GROUP BY ALL
), shares AS (
    SELECT *, sum(training) OVER (PARTITION BY feature)::BIGINT AS training_rows,
           sum(live) OVER (PARTITION BY feature)::BIGINT AS live_rows,
           greatest(training, 0.5) / nullif(training_rows, 0) AS expected,
           greatest(live, 0.5) / nullif(live_rows, 0) AS found
    FROM bins
)
SELECT feature, training_rows, live_rows,
       sum(abs(live / nullif(live_rows, 0) - training / nullif(training_rows, 0))) / 2 AS moved_share,
       sum((found - expected) * ln(found / expected)) AS stability_index
FROM shares
GROUP BY ALL
