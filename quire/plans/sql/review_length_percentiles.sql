-- Per rating: rows and nearest-rank 50th, 90th and 99th percentiles of review_length
-- (the smallest length with at least p% of the rating's rows at or below it).
SELECT rating, CAST(max(total) AS BIGINT) AS reviews,
       CAST(min(review_length) FILTER (WHERE cum * 100 >= total * 50) AS INTEGER) AS p50,
       CAST(min(review_length) FILTER (WHERE cum * 100 >= total * 90) AS INTEGER) AS p90,
       CAST(min(review_length) FILTER (WHERE cum * 100 >= total * 99) AS INTEGER) AS p99
FROM (SELECT rating, review_length,
             sum(n) OVER (PARTITION BY rating ORDER BY review_length) AS cum,
             sum(n) OVER (PARTITION BY rating) AS total
      FROM (SELECT rating, review_length, count(*) AS n FROM features_v1 GROUP BY rating, review_length))
GROUP BY rating
