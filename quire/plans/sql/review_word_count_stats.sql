-- Word-count statistics of the Gold reviews.
SELECT CAST(count(*) AS BIGINT) AS reviews, min(review_length) AS min_words, max(review_length) AS max_words,
       avg(review_length) AS avg_words, CAST(sum(review_length) AS BIGINT) AS total_words
FROM features_v1
