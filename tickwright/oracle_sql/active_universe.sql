WITH d AS (SELECT max(listed_on) AS day FROM listings)
SELECT l.symbol, l.exchange_code, upper(trim(l.currency)) AS currency, x.timezone
FROM listings l CROSS JOIN d
LEFT JOIN exchanges x ON x.exchange_code = l.exchange_code
WHERE l.listed_on <= d.day AND (l.delisted_on IS NULL OR l.delisted_on > d.day)
