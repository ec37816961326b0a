-- Raw date texts that do not parse in the review layout, per column.
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT 'date_added' AS column_name, date_added AS raw_value FROM reviews
      UNION ALL
      SELECT 'date_updated', date_updated FROM reviews)
WHERE NOT coalesce(regexp_matches(raw_value, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
                   AND try_strptime(substring(raw_value, 5), '%b %d %H:%M:%S %z %Y') IS NOT NULL, false)
GROUP BY column_name, raw_value
