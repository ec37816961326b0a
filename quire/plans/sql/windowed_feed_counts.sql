-- Per UTC day of date_updated: first-delivered lines received before the day's
-- end plus two days, and the lines received later.
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       CAST(count_if(received_at < window_start + INTERVAL 3 DAY) AS BIGINT) AS reviews,
       CAST(count_if(received_at >= window_start + INTERVAL 3 DAY) AS BIGINT) AS late_lines
FROM (SELECT received_at,
             date_trunc('day', timezone('UTC', try_strptime(substring(date_updated, 5), '%b %d %H:%M:%S %z %Y'))) AS window_start
      FROM stream_ingest_review_feed
      WHERE regexp_matches(date_updated, '^(?i)(mon|tue|wed|thu|fri|sat|sun) '))
WHERE window_start IS NOT NULL
GROUP BY window_start
