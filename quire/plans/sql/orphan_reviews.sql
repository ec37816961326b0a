-- Clean reviews whose book_id matches no books row.
SELECT * FROM reviews_clean r WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = r.book_id)
