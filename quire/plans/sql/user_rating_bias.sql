-- Per reviewer: mean deviation of their ratings from the reviewed books' means.
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, avg(rating) AS avg_rating, avg(rating - book_mean) AS avg_deviation
FROM (SELECT *, avg(rating) OVER (PARTITION BY book_id) AS book_mean FROM reviews_clean)
GROUP BY user_id
