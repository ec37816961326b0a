-- Per book, clean reviews at each star rating and their total.
SELECT book_id,
       CAST(count_if(rating = 1) AS BIGINT) AS r1, CAST(count_if(rating = 2) AS BIGINT) AS r2,
       CAST(count_if(rating = 3) AS BIGINT) AS r3, CAST(count_if(rating = 4) AS BIGINT) AS r4,
       CAST(count_if(rating = 5) AS BIGINT) AS r5, CAST(count(*) AS BIGINT) AS reviews
FROM reviews_clean GROUP BY book_id
