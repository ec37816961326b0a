-- Per book, the three Gold reviews with most votes, ties by review_id.
SELECT book_id, rank_no, review_id, user_id, n_votes, rating
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY n_votes DESC NULLS LAST, review_id) AS INTEGER) AS rank_no
      FROM features_v1)
WHERE rank_no <= 3
