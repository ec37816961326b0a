-- Gold features_v1: cleaned curated rows with word counts and per-book stats.
SELECT book_id, review_id, title, author_id, name, user_id, rating, review_text, language,
       n_votes, date_added,
       CAST(len(string_split(review_text, ' ')) AS INTEGER) AS review_length,
       avg(rating) OVER (PARTITION BY book_id) AS avg_rating_per_book,
       CAST(count(*) OVER (PARTITION BY book_id) AS BIGINT) AS num_reviews_per_book
FROM clean_curated
