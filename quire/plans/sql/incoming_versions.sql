-- Accepted feed rows passing the Silver filters, in Silver columns, with the
-- version instant of date_updated (NULL when unparsable) and seq_no.
SELECT review_id, book_id, user_id, rating, trim(review_text, ' ') AS review_text,
       CAST(n_votes AS VARCHAR) AS n_votes, date_added,
       CASE WHEN regexp_matches(date_updated, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
            THEN try_strptime(substring(date_updated, 5), '%b %d %H:%M:%S %z %Y') END AS vts,
       seq_no
FROM ingest_review_feed
WHERE review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
  AND rating BETWEEN 1 AND 5 AND length(trim(review_text, ' ')) >= 10
