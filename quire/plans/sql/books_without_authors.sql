-- Books with no bridge row naming an author, with their listing counts.
SELECT book_id, CAST(count(*) AS BIGINT) AS listings FROM books b
WHERE NOT EXISTS (SELECT 1 FROM book_authors ba WHERE ba.book_id = b.book_id AND ba.author_id IS NOT NULL)
GROUP BY book_id
