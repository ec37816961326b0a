-- Typed Silver rows of the accepted feed lines, every delivery kept.
SELECT seq_no, timezone('UTC', received_at) AS received_at,
       line->>'$.review_id' AS review_id, line->>'$.user_id' AS user_id, line->>'$.book_id' AS book_id,
       CAST(json_extract(line, '$.rating') AS INTEGER) AS rating,
       line->>'$.review_text' AS review_text, line->>'$.date_added' AS date_added,
       line->>'$.date_updated' AS date_updated,
       CAST(json_extract(line, '$.n_votes') AS INTEGER) AS n_votes
FROM feed_classified WHERE reason IS NULL
