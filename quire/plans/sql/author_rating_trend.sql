-- Per author and UTC year of date_added: curated rows, distinct reviews, mean rating.
SELECT author_id, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS link_rows,
       CAST(count(DISTINCT review_id) AS BIGINT) AS reviews, avg(rating) AS avg_rating
FROM (SELECT *, CASE WHEN regexp_matches(date_added, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
                     THEN try_strptime(substring(date_added, 5), '%b %d %H:%M:%S %z %Y') END AS ts
      FROM curated_reviews WHERE author_id IS NOT NULL)
WHERE ts IS NOT NULL
GROUP BY author_id, year(timezone('UTC', ts))
