WITH
-- @bars
SELECT payload_id, date_key, bar['1. open'] AS open_text, bar['2. high'] AS high_text,
       bar['3. low'] AS low_text, bar['4. close'] AS close_text, bar['5. volume'] AS volume_text
FROM bar_rows
