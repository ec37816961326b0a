-- Clean reviews whose date_added parses, with the instant and its UTC month.
SELECT *, date_trunc('month', CAST(timezone('UTC', ts) AS DATE)) AS month_start
FROM (SELECT *, CASE WHEN regexp_matches(date_added, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
                     THEN try_strptime(substring(date_added, 5), '%b %d %H:%M:%S %z %Y') END AS ts
      FROM reviews_clean)
WHERE ts IS NOT NULL
