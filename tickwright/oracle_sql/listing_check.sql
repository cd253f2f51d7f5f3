WITH
-- @bars
, l AS (SELECT upper(trim(symbol)) AS symbol, listed_on, delisted_on FROM listings)
SELECT symbol, reason, bars FROM (
    SELECT f.symbol,
           CASE WHEN bool_or(l.symbol IS NULL) THEN 'not_listed' ELSE 'outside_listing' END AS reason,
           CASE WHEN bool_or(l.symbol IS NULL) THEN count(*)
                ELSE count(*) FILTER (WHERE f.date < l.listed_on
                                      OR (l.delisted_on IS NOT NULL AND f.date >= l.delisted_on)) END AS bars
    FROM fact f LEFT JOIN l ON l.symbol = f.symbol
    GROUP BY f.symbol)
WHERE reason = 'not_listed' OR bars > 0
