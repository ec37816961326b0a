-- Accepted feed rows whose line text was not delivered before under a lower seq_no.
SELECT seq_no, received_at, review_id, user_id, book_id, rating, review_text, date_added, date_updated, n_votes
FROM (SELECT f.*, row_number() OVER (PARTITION BY c.line ORDER BY f.seq_no) AS delivery
      FROM ingest_review_feed f JOIN feed_classified c ON c.seq_no = f.seq_no)
WHERE delivery = 1
