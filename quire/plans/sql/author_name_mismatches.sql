-- Listings whose printed author name differs from the first credited author's name.
SELECT b.book_id, b.author_name, a.author_id, a.name
FROM (SELECT book_id, author_name, authors[1].author_id AS first_id FROM books WHERE len(authors) > 0) b
JOIN authors a ON a.author_id = b.first_id
WHERE NOT coalesce(lower(trim(b.author_name, ' ')) = lower(trim(a.name, ' ')), false)
