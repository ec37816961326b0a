-- Every version of each review, consecutive equal versions dropped, with validity interval.
SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added,
       timezone('UTC', vts) AS valid_from,
       timezone('UTC', lead(vts) OVER w) AS valid_to,
       lead(src) OVER w IS NULL AS is_current
FROM (SELECT *, lag(src) OVER w0 IS NOT NULL
                AND lag(rating) OVER w0 IS NOT DISTINCT FROM rating
                AND lag(review_text) OVER w0 IS NOT DISTINCT FROM review_text
                AND lag(n_votes) OVER w0 IS NOT DISTINCT FROM n_votes AS same
      FROM (SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added,
                   CAST(NULL AS TIMESTAMPTZ) AS vts, CAST(NULL AS BIGINT) AS seq_no, 0 AS src
            FROM reviews_clean
            UNION ALL
            SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added, vts, seq_no, 1
            FROM incoming_versions)
      WINDOW w0 AS (PARTITION BY review_id ORDER BY src, vts ASC NULLS FIRST, seq_no))
WHERE NOT same
WINDOW w AS (PARTITION BY review_id ORDER BY src, vts ASC NULLS FIRST, seq_no)
