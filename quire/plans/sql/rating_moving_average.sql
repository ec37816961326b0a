-- Per book and month: reviews, mean rating and the mean over that month and the two before.
SELECT m.book_id, CAST(m.month_start AS DATE) AS month_start, m.reviews,
       CAST(m.s AS DOUBLE) / m.reviews AS avg_rating,
       (SELECT CAST(sum(p.s) AS DOUBLE) / sum(p.reviews) FROM monthly p
        WHERE p.book_id = m.book_id AND p.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start) AS avg_rating_3m
FROM monthly m
