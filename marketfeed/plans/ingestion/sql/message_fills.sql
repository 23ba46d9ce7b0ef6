-- The fills that are not passed over, each with whether it is accepted.
WITH opened AS (
    SELECT * FROM message_documents WHERE verdict = 'open'
), entries AS (
    SELECT msg_id, venue, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT msg_id, venue, CASE venue
            WHEN 'binance' THEN [json_extract(doc -> '$.data.o', ['$.s', '$.S', '$.p', '$.q', '$.T'])]
            WHEN 'bybit'
                THEN [json_extract(doc -> '$.data', ['$.symbol', '$.side', '$.price', '$.size', '$.updatedTime'])]
            WHEN 'okx' THEN flatten([
                [
                    [json_extract(item, '$.instId')] || json_extract(detail, ['$.side', '$.bkPx', '$.sz', '$.ts'])
                    FOR detail IN json_extract(item, '$.details[*]')
                ]
                FOR item IN json_extract(doc, '$.data[*]')
            ])
            WHEN 'kraken' THEN [
                json_extract(trade, ['$.symbol', '$.side', '$.price', '$.qty', '$.timestamp'])
                FOR trade IN json_extract(doc, '$.data[*]')
            ]
            ELSE [
                json_extract(trade, ['$.product_id', '$.side', '$.price', '$.size', '$.time'])
                FOR trade IN json_extract(doc, '$.events[*].trades[*]')
            ]
        END AS listed
        FROM opened
    )
), typed AS (
    SELECT msg_id, venue, place,
           if(json_type(entry[1]) = 'VARCHAR', entry[1] ->> '$', NULL) AS symbol,
           entry[2] ->> '$' AS side,
           json_type(entry[2]) = 'VARCHAR' AS has_side,
           [
               CASE
                   WHEN amount IS NULL THEN if(venue IN ('bybit', 'okx'), NULL, 0.0::DOUBLE)
                   WHEN (amount ->> '$') SIMILAR TO '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *'
                       THEN try_cast(trim(amount ->> '$') AS DOUBLE)
               END
               FOR amount IN entry[3:4]
           ] AS amounts,
           entry[5] ->> '$' AS time_text
    FROM entries
)
SELECT msg_id, venue, symbol, side, amounts[1] AS price, amounts[2] AS quantity, time_text,
       (row_number() OVER in_order - 1)::INT AS pos,
       bool_and(symbol IS NOT NULL) OVER in_order
           AND bool_and(list_count(amounts) = 2) OVER (PARTITION BY msg_id) AS accepted
FROM typed
WHERE venue NOT IN ('kraken', 'coinbase')
   OR (has_side AND list_count(amounts) = 2 AND (venue = 'coinbase' OR symbol IS NOT NULL))
WINDOW in_order AS (PARTITION BY msg_id ORDER BY place)
