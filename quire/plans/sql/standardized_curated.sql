-- Reporting clean-up of curated rows: valid keys and ratings, defaults, names, instants.
-- Names are cased per word with the Unicode full mappings: upper-case 'ß' is 'SS',
-- a word-final capital sigma lower-cases to the final form, 'İ' to i + U+0307.
SELECT review_id, book_id,
       array_to_string(list_transform(string_split(trim(title, ' '), ' '), lambda w: replace(upper(w[1]), 'ẞ', 'SS') || lower(replace(regexp_replace(w[2:], '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇'))), ' ') AS title,
       author_id,
       array_to_string(list_transform(string_split(trim(name, ' '), ' '), lambda w: replace(upper(w[1]), 'ẞ', 'SS') || lower(replace(regexp_replace(w[2:], '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇'))), ' ') AS name,
       user_id,
       TRY_CAST(regexp_extract(CAST(rating AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) AS rating,
       review_text,
       coalesce(language, 'Unknown') AS language,
       coalesce(TRY_CAST(regexp_extract(CAST(n_votes AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER), 0) AS n_votes,
       CASE WHEN regexp_matches(date_added, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
            THEN timezone('UTC', try_strptime(substring(date_added, 5), '%b %d %H:%M:%S %z %Y')) END AS date_added
FROM curated_reviews
WHERE coalesce(trim(review_id, ' '), '') <> '' AND coalesce(trim(book_id, ' '), '') <> ''
  AND coalesce(trim(user_id, ' '), '') <> '' AND coalesce(trim(author_id, ' '), '') <> ''
  AND TRY_CAST(regexp_extract(CAST(rating AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) BETWEEN 1 AND 5
