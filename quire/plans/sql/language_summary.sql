-- Per language after the reporting clean-up: link rows, reviews, mean rating, books.
SELECT language, CAST(count(*) AS BIGINT) AS link_rows, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
       avg(rating) AS avg_rating, CAST(count(DISTINCT book_id) AS BIGINT) AS books
FROM standardized_curated GROUP BY language
