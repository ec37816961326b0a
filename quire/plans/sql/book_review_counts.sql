-- Per book over curated rows: mean rating and rows with a review_id.
SELECT book_id, avg(rating) AS avg_rating_per_book, CAST(count(review_id) AS BIGINT) AS review_count_per_book
FROM curated_reviews WHERE book_id IS NOT NULL GROUP BY book_id
