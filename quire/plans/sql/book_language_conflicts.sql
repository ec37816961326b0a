-- Books listed under two or more non-blank language codes.
SELECT c.book_id, l.listings, c.languages
FROM (SELECT book_id, list_sort(list(code)) AS languages
      FROM (SELECT DISTINCT book_id, trim(language_code, ' ') AS code FROM books
            WHERE coalesce(trim(language_code, ' '), '') <> '')
      GROUP BY book_id HAVING count(*) >= 2) c
JOIN (SELECT book_id, CAST(count(*) AS BIGINT) AS listings FROM books GROUP BY book_id) l
  ON l.book_id = c.book_id
