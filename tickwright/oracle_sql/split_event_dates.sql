SELECT event_id, upper(trim(symbol)) AS symbol,
       CASE WHEN regexp_full_match(substr(split_at, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(split_at, 1, 10), '%Y-%m-%d') AS DATE) END AS split_date
FROM split_events
