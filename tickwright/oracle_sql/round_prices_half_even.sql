WITH
-- @bars
SELECT payload_id, date_key,
       round_even(open * 100, 0) / 100 AS open, round_even(high * 100, 0) / 100 AS high,
       round_even(low * 100, 0) / 100 AS low, round_even(close * 100, 0) / 100 AS close
FROM typed_bars
