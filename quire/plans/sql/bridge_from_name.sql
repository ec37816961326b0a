-- Distinct (book, author) pairs whose printed name equals the author's name exactly.
SELECT DISTINCT b.book_id, a.author_id FROM books b JOIN authors a ON b.author_name = a.name
