-- For each book, the ten books with the most similar sets of reviewers.
SELECT a AS book_id, CAST(rank_no AS INTEGER) AS rank_no, b AS other_book_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, shared DESC, b) AS rank_no
      FROM (SELECT a, b, shared, shared / (x.size + y.size - shared) AS similarity
            FROM (SELECT l.book_id AS a, r.book_id AS b, count(*) AS shared
                  FROM (SELECT DISTINCT book_id, user_id FROM reviews_clean WHERE book_id <> '' AND user_id <> '') l
                  JOIN (SELECT DISTINCT book_id, user_id FROM reviews_clean WHERE book_id <> '' AND user_id <> '') r
                    ON l.user_id = r.user_id AND l.book_id <> r.book_id
                  GROUP BY 1, 2)
            JOIN (SELECT book_id, count(DISTINCT user_id) AS size FROM reviews_clean WHERE user_id <> '' GROUP BY 1) x ON x.book_id = a
            JOIN (SELECT book_id, count(DISTINCT user_id) AS size FROM reviews_clean WHERE user_id <> '' GROUP BY 1) y ON y.book_id = b))
WHERE rank_no <= 10
