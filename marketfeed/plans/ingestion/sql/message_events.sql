SELECT msg_id, pos,
       if(venue = 'binance', 'Binance', venue) AS exchange,
       if(venue = 'kraken', replace(symbol, '/', '-'), symbol) AS symbol,
       if(venue IN ('kraken', 'coinbase'), upper(side), side) AS side,
       price, quantity, time_text
FROM message_fills
WHERE accepted
