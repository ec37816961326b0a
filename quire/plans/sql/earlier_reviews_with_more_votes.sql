-- For each Gold review, the older reviews of its book with more votes.
SELECT r.review_id, r.book_id, r.n_votes, timezone('UTC', r.ts) AS added_at,
       CASE WHEN any_value(r.ts) IS NOT NULL THEN CAST(count(o.review_id) AS BIGINT) END AS outranked_by
FROM dated_features r
LEFT JOIN dated_features o ON o.book_id = r.book_id AND o.ts < r.ts
 AND o.n_votes IS NOT NULL AND (r.n_votes IS NULL OR o.n_votes > r.n_votes)
GROUP BY r.review_id, r.book_id, r.n_votes, r.ts
