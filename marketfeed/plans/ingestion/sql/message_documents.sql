-- Each message's document, and its verdict where the envelope alone decides.
WITH documents AS (
    SELECT msg_id, venue, try_cast(payload AS JSON) AS doc FROM venue_messages
)
SELECT *,
       CASE
           WHEN doc IS NULL THEN 'rejected'
           WHEN venue = 'binance' THEN if(json_type(doc, '$.data.o') = 'OBJECT', 'open', 'rejected')
           WHEN venue = 'bybit' THEN CASE
               WHEN json_type(doc, '$.topic') IS NULL OR json_type(doc, '$.data') IS NULL THEN 'ignored'
               WHEN json_type(doc, '$.topic') <> 'VARCHAR' THEN 'rejected'
               WHEN NOT starts_with(doc ->> '$.topic', 'liquidation') THEN 'ignored'
               WHEN list_has_all(json_keys(doc, '$.data'), ['symbol', 'side', 'price', 'size', 'updatedTime'])
                   THEN 'open'
               ELSE 'rejected'
           END
           WHEN venue = 'okx' THEN CASE
               WHEN NOT list_has_all(json_keys(doc), ['arg', 'data']) OR 'event' IN json_keys(doc) THEN 'ignored'
               WHEN json_type(doc, '$.arg.channel') IS NULL THEN 'rejected'
               WHEN (doc ->> '$.arg.channel') IS DISTINCT FROM 'liquidation-orders' THEN 'ignored'
               WHEN json_type(doc, '$.data') = 'ARRAY' AND json_array_length(doc, '$.data')
                   = len([kind FOR kind IN json_type(doc, '$.data[*].details') IF kind = 'ARRAY']) THEN 'open'
               ELSE 'rejected'
           END
           WHEN venue = 'kraken'
               THEN if((doc ->> '$.channel') = 'trade' AND json_type(doc, '$.method') IS NULL, 'open', 'ignored')
           WHEN venue = 'coinbase' THEN CASE
               WHEN (doc ->> '$.channel') IS DISTINCT FROM 'market_trades' THEN 'ignored'
               WHEN len([kind FOR kind IN json_type(doc, '$.events[*]') IF kind <> 'OBJECT']) > 0 THEN 'rejected'
               ELSE 'open'
           END
           ELSE 'rejected'
       END AS verdict
FROM documents
