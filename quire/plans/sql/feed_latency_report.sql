-- Per UTC arrival date: lines, malformed lines, redeliveries and late accepted rows.
SELECT received_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(reason IS NOT NULL) AS BIGINT) AS malformed,
       CAST(count_if(delivery > 1) AS BIGINT) AS redelivered,
       CAST(count_if(reason IS NULL AND updated IS NOT NULL AND received_at - updated > INTERVAL 24 HOUR) AS BIGINT) AS late
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, received_at, reason,
             row_number() OVER (PARTITION BY line ORDER BY seq_no) AS delivery,
             CASE WHEN reason IS NULL AND regexp_matches(line->>'$.date_updated', '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
                  THEN try_strptime(substring(line->>'$.date_updated', 5), '%b %d %H:%M:%S %z %Y') END AS updated
      FROM feed_classified)
GROUP BY received_date
