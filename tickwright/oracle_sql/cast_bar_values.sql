WITH
-- @bars
SELECT payload_id, date_key, open, high, low, close, volume, date FROM typed_bars
