-- The twenty books with most Gold rows, ties by book_id.
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, book_id) AS INTEGER) AS rank_no, book_id, title, reviews, avg_rating
FROM (SELECT book_id, min(title) AS title, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS avg_rating
      FROM features_v1 GROUP BY book_id)
ORDER BY reviews DESC, book_id LIMIT 20
