-- Silver reviews_clean: valid raw reviews, one row per review_id.
SELECT review_id, book_id, user_id, rating, review_text, n_votes, date_added
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY review_id
           ORDER BY book_id ASC NULLS LAST, user_id ASC NULLS LAST, rating ASC NULLS LAST,
                    review_text ASC NULLS LAST, n_votes ASC NULLS LAST, date_added ASC NULLS LAST) AS rn
  FROM (
    SELECT review_id, book_id, user_id,
           TRY_CAST(regexp_extract(CAST(rating AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) AS rating,
           trim(review_text, ' ') AS review_text,
           CAST(n_votes AS VARCHAR) AS n_votes,
           CAST(date_added AS VARCHAR) AS date_added
    FROM reviews
    WHERE review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
  ) parsed
  WHERE rating BETWEEN 1 AND 5 AND length(review_text) >= 10
) ranked
WHERE rn = 1
