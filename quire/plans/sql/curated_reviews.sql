-- Gold curated_reviews: clean reviews x books rows x bridge rows, author attached.
SELECT r.review_id, r.book_id, b.title, a.author_id, a.name, r.user_id, r.rating,
       r.review_text, b.language_code AS language, r.n_votes, r.date_added
FROM reviews_clean r
JOIN books b ON b.book_id = r.book_id
JOIN book_authors ba ON ba.book_id = b.book_id
LEFT JOIN authors a ON a.author_id = ba.author_id
