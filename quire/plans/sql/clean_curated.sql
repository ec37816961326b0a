-- Gold cleaning of curated rows: one row per review_id, normalised text, int n_votes.
-- Lower-casing follows the Unicode full mapping: a word-final capital sigma
-- becomes the final form and a dotted capital I becomes i + U+0307.
SELECT review_id, book_id, trim(title, ' ') AS title, author_id, trim(name, ' ') AS name,
       user_id, rating, trim(lower(replace(regexp_replace(review_text, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS review_text, language,
       TRY_CAST(regexp_extract(CAST(n_votes AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) AS n_votes,
       date_added
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY review_id
           ORDER BY author_id ASC NULLS LAST, book_id ASC NULLS LAST, title ASC NULLS LAST,
                    name ASC NULLS LAST, user_id ASC NULLS LAST, rating ASC NULLS LAST,
                    review_text ASC NULLS LAST, language ASC NULLS LAST, n_votes ASC NULLS LAST,
                    date_added ASC NULLS LAST) AS rn
  FROM curated_reviews
  WHERE rating IS NOT NULL AND review_text IS NOT NULL AND book_id IS NOT NULL AND author_id IS NOT NULL
) ranked
WHERE rn = 1 AND length(trim(lower(replace(regexp_replace(review_text, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ')) >= 10
