docs AS (
    SELECT DISTINCT payload_id, requested_symbol, run_date, fetched_at, http_status, body
    FROM __QUOTE_DOCS__
),
valid AS (
    SELECT payload_id, body FROM docs WHERE body IS NOT NULL AND json_valid(body)
),
objects AS (
    SELECT payload_id, body FROM valid WHERE json_type(body) = 'OBJECT'
),
parsed_objects AS (
    SELECT payload_id,
           json_transform(body,
               '{"Meta Data": "MAP(VARCHAR, VARCHAR)", "Time Series (Daily)": "MAP(VARCHAR, MAP(VARCHAR, VARCHAR))"}') AS j,
           json_keys(body) AS top_keys
    FROM objects
),
typed AS (
    SELECT d.*, o.payload_id IS NOT NULL AS is_obj, o.j, o.top_keys
    FROM docs d LEFT JOIN parsed_objects o USING (payload_id)
),
doc_fields AS (
    SELECT payload_id, requested_symbol, run_date, fetched_at, body, is_obj, top_keys,
           j."Meta Data"['2. Symbol'] AS meta_symbol,
           j."Meta Data"['3. Last Refreshed'] AS refreshed_text,
           j."Time Series (Daily)" AS series
    FROM typed
),
bar_rows AS (
    SELECT payload_id, e.key AS date_key, e.value AS bar
    FROM (SELECT payload_id, unnest(map_entries(series)) AS e FROM doc_fields
          WHERE series IS NOT NULL)
),
bar_checks AS (
    SELECT payload_id,
           bool_or((map_contains(bar, '1. open') AND NOT coalesce(regexp_full_match(bar['1. open'], '-?[0-9]+(\.[0-9]+)?'), false))
                OR (map_contains(bar, '2. high') AND NOT coalesce(regexp_full_match(bar['2. high'], '-?[0-9]+(\.[0-9]+)?'), false))
                OR (map_contains(bar, '3. low') AND NOT coalesce(regexp_full_match(bar['3. low'], '-?[0-9]+(\.[0-9]+)?'), false))
                OR (map_contains(bar, '4. close') AND NOT coalesce(regexp_full_match(bar['4. close'], '-?[0-9]+(\.[0-9]+)?'), false))) AS bad_value,
           bool_or(map_contains(bar, '1. open')) AS has_open,
           bool_or(map_contains(bar, '2. high')) AS has_high,
           bool_or(map_contains(bar, '3. low')) AS has_low,
           bool_or(map_contains(bar, '4. close')) AS has_close,
           bool_or(NOT coalesce(regexp_full_match(bar['5. volume'], '-?[0-9]+'), false)) AS bad_volume
    FROM bar_rows GROUP BY payload_id
),
verdicts AS (
    SELECT f.payload_id, f.requested_symbol, f.run_date, f.fetched_at,
           upper(trim(f.meta_symbol)) AS symbol,
           CASE WHEN regexp_full_match(f.refreshed_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f.refreshed_text, '%Y-%m-%d') AS DATE) END AS last_refreshed,
           CASE WHEN f.series IS NOT NULL THEN CAST(cardinality(f.series) AS INTEGER) END AS bar_count,
           CASE WHEN f.body IS NULL THEN 'no_body'
                WHEN NOT f.is_obj THEN 'not_json'
                WHEN coalesce(cardinality(f.series), 0) = 0
                     AND len(list_intersect(f.top_keys, ['Error Message', 'Note', 'Information'])) > 0
                     THEN 'vendor_message'
                WHEN f.meta_symbol IS NULL THEN 'no_meta'
                WHEN coalesce(cardinality(f.series), 0) = 0 THEN 'empty_series'
                WHEN c.bad_value OR NOT c.has_open OR NOT c.has_high OR NOT c.has_low
                     OR NOT c.has_close THEN 'bad_price'
                WHEN c.bad_volume THEN 'bad_volume'
           END AS reason
    FROM doc_fields f LEFT JOIN bar_checks c USING (payload_id)
),
typed_bars AS (
    SELECT b.payload_id, b.date_key,
           CASE WHEN regexp_full_match(b.bar['1. open'], '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.bar['1. open'] AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(b.bar['2. high'], '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.bar['2. high'] AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(b.bar['3. low'], '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.bar['3. low'] AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(b.bar['4. close'], '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.bar['4. close'] AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(b.bar['5. volume'], '-?[0-9]+') THEN TRY_CAST(b.bar['5. volume'] AS BIGINT) END AS volume,
           CASE WHEN regexp_full_match(b.date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(b.date_key, '%Y-%m-%d') AS DATE) END AS date
    FROM bar_rows b
),
xbars AS (
    SELECT t.payload_id, t.date_key,
           round_even(t.open * 100, 0) / 100 AS open,
           round_even(t.high * 100, 0) / 100 AS high,
           round_even(t.low * 100, 0) / 100 AS low,
           round_even(t.close * 100, 0) / 100 AS close,
           t.volume, t.date, v.symbol, v.last_refreshed,
           CAST(year(t.date) AS INTEGER) AS year, CAST(weekofyear(t.date) AS INTEGER) AS week_no,
           CAST(month(t.date) AS INTEGER) AS month, CAST(isodow(t.date) - 1 AS INTEGER) AS day_no,
           v.run_date, v.fetched_at
    FROM typed_bars t JOIN verdicts v USING (payload_id)
    WHERE v.reason IS NULL
),
fact AS (
    SELECT open, high, low, close, volume, date, symbol, last_refreshed, year, week_no, month,
           day_no, payload_id
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                       ORDER BY fetched_at DESC, payload_id DESC) AS rn
          FROM xbars WHERE date IS NOT NULL)
    WHERE rn = 1
),
clean_splits AS (
    SELECT DISTINCT upper(trim(symbol)) AS symbol,
           CAST(try_strptime(substr(split_at, 1, 10), '%Y-%m-%d') AS DATE) AS split_date,
           CAST(split_ratio AS DOUBLE) AS split_ratio
    FROM __SPLIT_EVENTS__
    WHERE regexp_full_match(substr(split_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(split_at, 1, 10), '%Y-%m-%d') IS NOT NULL
      AND split_ratio IS NOT NULL AND split_ratio > 0
),
combined AS (
    SELECT symbol, split_date, product(split_ratio) AS split_ratio
    FROM clean_splits GROUP BY symbol, split_date
),
ranges AS (
    SELECT s.symbol,
           coalesce((SELECT max(p.split_date) FROM combined p
                     WHERE p.symbol = s.symbol AND p.split_date < s.split_date),
                    (SELECT min(f.date) FROM fact f WHERE f.symbol = s.symbol)) AS valid_from,
           CAST(s.split_date - INTERVAL 1 DAY AS DATE) AS valid_to,
           (SELECT product(l.split_ratio) FROM combined l
            WHERE l.symbol = s.symbol AND l.split_date >= s.split_date) AS factor
    FROM combined s
),
intervals AS (
    SELECT * FROM ranges WHERE valid_from < valid_to
),
adjusted AS (
    SELECT f.symbol, f.date, f.close,
           coalesce(round(f.close / i.factor * 100) / 100, f.close) AS split_close_price
    FROM fact f LEFT JOIN intervals i
      ON i.symbol = f.symbol AND f.date BETWEEN i.valid_from AND i.valid_to
)
