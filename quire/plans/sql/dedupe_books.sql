-- One listing per book_id, first by the listing columns and then the author
-- list element by element, ascending with NULLs last; with listing counts.
SELECT book_id, title, author_name, authors, language_code, publication_year, num_pages, publisher,
       format, listings
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY book_id) AS BIGINT) AS listings,
             row_number() OVER (
               PARTITION BY book_id
               ORDER BY title ASC NULLS LAST, author_name ASC NULLS LAST, language_code ASC NULLS LAST,
                        publication_year ASC NULLS LAST, num_pages ASC NULLS LAST, publisher ASC NULLS LAST,
                        format ASC NULLS LAST,
                        list_transform(authors, lambda e: {'a_missing': e.author_id IS NULL, 'a': coalesce(e.author_id, ''),
                                                      'r_missing': e.role IS NULL, 'r': coalesce(e.role, '')}) ASC NULLS LAST) AS rn
      FROM books)
WHERE rn = 1
