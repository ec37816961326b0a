-- First-delivered feed rows passing the Silver filters, joined as in curation.
SELECT r.seq_no, r.review_id, r.book_id, b.title, a.author_id, a.name, r.user_id, r.rating,
       r.review_text, b.language_code AS language, r.n_votes, r.date_added
FROM (SELECT seq_no, review_id, book_id, user_id, rating, trim(review_text, ' ') AS review_text,
             CAST(n_votes AS VARCHAR) AS n_votes, date_added
      FROM stream_ingest_review_feed
      WHERE review_id IS NOT NULL AND book_id IS NOT NULL AND user_id IS NOT NULL
        AND rating BETWEEN 1 AND 5 AND length(trim(review_text, ' ')) >= 10) r
JOIN books b ON b.book_id = r.book_id
JOIN book_authors ba ON ba.book_id = b.book_id
LEFT JOIN authors a ON a.author_id = ba.author_id
