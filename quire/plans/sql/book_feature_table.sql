-- One row per book of the Gold feature table.
SELECT book_id, min(title) AS title, max(avg_rating_per_book) AS avg_rating_per_book,
       max(num_reviews_per_book) AS num_reviews_per_book, avg(review_length) AS avg_review_length,
       CAST(count(DISTINCT author_id) AS BIGINT) AS authors, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM features_v1 GROUP BY book_id
