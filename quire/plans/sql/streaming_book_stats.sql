-- Per book over the merged reviews: mean rating and review count.
SELECT book_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS num_reviews
FROM upsert_review_feed GROUP BY book_id
