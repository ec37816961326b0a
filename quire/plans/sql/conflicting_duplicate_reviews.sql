-- review_ids whose raw rows are not all identical.
SELECT review_id, CAST(sum(copies) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT review_id, count(*) AS copies FROM reviews WHERE review_id IS NOT NULL
      GROUP BY review_id, user_id, book_id, rating, review_text, date_added, date_updated, n_votes)
GROUP BY review_id HAVING count(*) >= 2
