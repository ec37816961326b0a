-- Per author: books credited, distinct reviews and their mean rating.
SELECT a.author_id, a.name, CAST(coalesce(b.books, 0) AS BIGINT) AS books,
       CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, r.avg_rating
FROM authors a
LEFT JOIN (SELECT author_id, count(DISTINCT book_id) AS books FROM book_authors WHERE author_id IS NOT NULL GROUP BY author_id) b
  ON b.author_id = a.author_id
LEFT JOIN (SELECT author_id, count(*) AS reviews, avg(rating) AS avg_rating
           FROM (SELECT DISTINCT author_id, review_id, rating FROM curated_reviews WHERE author_id IS NOT NULL)
           GROUP BY author_id) r
  ON r.author_id = a.author_id
