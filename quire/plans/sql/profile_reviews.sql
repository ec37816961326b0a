-- Rows and defects of the raw reviews in one row.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(review_id IS NULL) AS BIGINT) AS null_review_id,
       CAST(count_if(book_id IS NULL) AS BIGINT) AS null_book_id,
       CAST(count_if(user_id IS NULL) AS BIGINT) AS null_user_id,
       CAST(count_if(rating IS NULL) AS BIGINT) AS null_rating,
       CAST(count_if(review_text IS NULL OR trim(review_text, ' ') = '') AS BIGINT) AS empty_text
FROM reviews
