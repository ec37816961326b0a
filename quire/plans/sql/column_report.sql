-- Type and non-NULL count of every curated column.
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type, CAST(non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM curated_reviews) AS BIGINT) AS total_rows
FROM (SELECT 'review_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(review_id) AS non_null FROM curated_reviews
      UNION ALL SELECT 'book_id', 2, 'string', count(book_id) FROM curated_reviews
      UNION ALL SELECT 'title', 3, 'string', count(title) FROM curated_reviews
      UNION ALL SELECT 'author_id', 4, 'string', count(author_id) FROM curated_reviews
      UNION ALL SELECT 'name', 5, 'string', count(name) FROM curated_reviews
      UNION ALL SELECT 'user_id', 6, 'string', count(user_id) FROM curated_reviews
      UNION ALL SELECT 'rating', 7, 'int', count(rating) FROM curated_reviews
      UNION ALL SELECT 'review_text', 8, 'string', count(review_text) FROM curated_reviews
      UNION ALL SELECT 'language', 9, 'string', count(language) FROM curated_reviews
      UNION ALL SELECT 'n_votes', 10, 'string', count(n_votes) FROM curated_reviews
      UNION ALL SELECT 'date_added', 11, 'string', count(date_added) FROM curated_reviews)
