-- Per non-NULL author over curated rows: mean rating and rows.
SELECT author_id, avg(rating) AS avg_rating, CAST(count(*) AS BIGINT) AS reviews
FROM curated_reviews WHERE author_id IS NOT NULL GROUP BY author_id
