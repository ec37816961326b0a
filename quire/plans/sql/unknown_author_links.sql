-- Bridge links to a NULL or unknown author, per (book, author).
SELECT book_id, author_id, CAST(count(*) AS BIGINT) AS links FROM book_authors ba
WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = ba.author_id)
GROUP BY book_id, author_id
