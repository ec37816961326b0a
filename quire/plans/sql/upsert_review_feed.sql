-- reviews_clean with each review's latest incoming version in its place, or added.
SELECT * FROM reviews_clean r
WHERE NOT EXISTS (SELECT 1 FROM incoming_versions i WHERE i.review_id = r.review_id)
UNION ALL
SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY vts DESC NULLS LAST, seq_no DESC) AS rn
      FROM incoming_versions)
WHERE rn = 1
