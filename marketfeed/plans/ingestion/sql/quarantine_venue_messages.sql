WITH fills AS (
    SELECT msg_id, count_if(accepted) AS kept, bool_and(accepted) AS is_whole,
           bool_or(price IS NULL OR quantity IS NULL) AS has_bad_amount
    FROM message_fills
    GROUP BY msg_id
)
SELECT msg_id, venue,
       CASE
           WHEN verdict = 'rejected' OR NOT is_whole THEN 'rejected' WHEN kept > 0 THEN 'parsed' ELSE 'ignored'
       END AS outcome,
       coalesce(kept, 0)::INT AS event_count,
       CASE
           WHEN venue NOT IN ('binance', 'bybit', 'okx', 'kraken', 'coinbase') THEN 'unknown venue'
           WHEN doc IS NULL THEN 'not a JSON document'
           WHEN verdict = 'rejected' OR has_bad_amount THEN 'malformed message'
           WHEN NOT is_whole THEN 'fill without a symbol'
       END AS reason
FROM message_documents
LEFT JOIN fills USING (msg_id)
