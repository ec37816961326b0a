-- Per book: clean reviews, those with spoiler markup, and their share.
SELECT book_id, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count_if(contains(review_text, '(view spoiler)[')) AS BIGINT) AS spoiler_reviews,
       count_if(contains(review_text, '(view spoiler)[')) / count(*) AS spoiler_share
FROM reviews_clean GROUP BY book_id
