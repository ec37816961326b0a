-- Per book and month of clean dated reviews: row count and rating sum.
SELECT book_id, month_start, CAST(count(*) AS BIGINT) AS reviews, sum(rating) AS s
FROM dated_reviews GROUP BY book_id, month_start
