-- Reviewers whose clean review count lies above Q3 + 3 * (Q3 - Q1), with
-- nearest-rank quartiles over the per-reviewer counts.
SELECT u.user_id, u.reviews, q.q1, q.q3, CAST(q.q3 + 3 * (q.q3 - q.q1) AS DOUBLE) AS threshold
FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS reviews FROM reviews_clean GROUP BY user_id) u
CROSS JOIN (SELECT CAST(min(reviews) FILTER (WHERE cum * 4 >= total) AS BIGINT) AS q1,
                   CAST(min(reviews) FILTER (WHERE cum * 4 >= total * 3) AS BIGINT) AS q3
            FROM (SELECT reviews, sum(n) OVER (ORDER BY reviews) AS cum, sum(n) OVER () AS total
                  FROM (SELECT reviews, count(*) AS n
                        FROM (SELECT user_id, count(*) AS reviews FROM reviews_clean GROUP BY user_id)
                        GROUP BY reviews))) q
WHERE u.reviews > q.q3 + 3 * (q.q3 - q.q1)
