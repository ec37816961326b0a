-- Raw rating texts that do not give 1..5, with their parse and count.
SELECT rating AS raw_rating,
       TRY_CAST(regexp_extract(CAST(rating AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) AS parsed_rating,
       CAST(count(*) AS BIGINT) AS occurrences
FROM reviews
WHERE coalesce(TRY_CAST(regexp_extract(CAST(rating AS VARCHAR), '^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z', 1) AS INTEGER) BETWEEN 1 AND 5, false) = false
GROUP BY rating
