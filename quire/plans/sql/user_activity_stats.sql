-- Per reviewer: volume, mean rating, distinct books, first and last parsed review time.
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
       CAST(count(DISTINCT book_id) AS BIGINT) AS books,
       timezone('UTC', min(ts)) AS first_review, timezone('UTC', max(ts)) AS last_review
FROM (SELECT *, CASE WHEN regexp_matches(date_added, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
                     THEN try_strptime(substring(date_added, 5), '%b %d %H:%M:%S %z %Y') END AS ts
      FROM reviews_clean)
GROUP BY user_id
