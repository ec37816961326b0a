-- Rows and mean rating per (language, book), per language and overall.
SELECT CASE grouping(language, book_id) WHEN 0 THEN 'book' WHEN 1 THEN 'language' ELSE 'all' END AS level,
       language, book_id, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS avg_rating
FROM standardized_curated GROUP BY ROLLUP (language, book_id)
