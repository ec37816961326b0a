-- Monthly volume, mean rating, distinct books and users of clean reviews.
SELECT CAST(month_start AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS reviews,
       CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
       CAST(count(DISTINCT book_id) AS BIGINT) AS distinct_books,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
FROM dated_reviews GROUP BY month_start
