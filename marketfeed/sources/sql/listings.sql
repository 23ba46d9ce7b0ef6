SELECT exchange, symbol, arg_min(asset, instrument_id) AS asset FROM instruments GROUP BY ALL
