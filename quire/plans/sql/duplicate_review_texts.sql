-- Clean review texts held by two or more review_ids.
SELECT review_text, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT book_id) AS BIGINT) AS books
FROM reviews_clean GROUP BY review_text HAVING count(DISTINCT review_id) >= 2
