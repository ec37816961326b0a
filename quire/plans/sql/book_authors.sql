-- Book-to-author bridge from the books' authors lists, one row per element.
SELECT book_id, a.author_id AS author_id
FROM (SELECT book_id, unnest(authors) AS a FROM books)
