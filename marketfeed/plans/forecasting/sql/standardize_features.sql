SELECT trade_id,
       coalesce(
           (COLUMNS('^(price|quantity|notional|rolling|volatility|side).*')
               - avg(COLUMNS('^(price|quantity|notional|rolling|volatility|side).*')) OVER ())
               / nullif(stddev(COLUMNS('^(price|quantity|notional|rolling|volatility|side).*')) OVER (), 0),
           0
       ) AS "\0",
       label
FROM training_features
