WITH
-- @bars
SELECT symbol, date, rule FROM (
    SELECT symbol, date,
           CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
                     OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'nonpositive_price'
                WHEN coalesce(low > high, false) THEN 'low_above_high'
                WHEN coalesce(open < low, false) OR coalesce(open > high, false) THEN 'open_outside_range'
                WHEN coalesce(close < low, false) OR coalesce(close > high, false) THEN 'close_outside_range'
                WHEN coalesce(volume < 0, false) THEN 'negative_volume' END AS rule
    FROM fact)
WHERE rule IS NOT NULL
