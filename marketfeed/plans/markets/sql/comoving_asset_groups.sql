WITH RECURSIVE links AS (
    SELECT unnest([asset_a, asset_b]) AS asset, unnest([asset_b, asset_a]) AS other
    FROM asset_return_correlation
    WHERE correlation >= 0.7 AND hour_count >= 10
), reached (asset, other) AS (
    SELECT DISTINCT asset, asset FROM listed_trades WHERE is_spot
    UNION
    SELECT r.asset, l.other FROM reached r JOIN links l ON l.asset = r.other
)
SELECT asset, min(other) AS group_asset, count(*) AS group_size, count(l.other) AS link_count
FROM reached
LEFT JOIN links l USING (asset, other)
GROUP BY asset
