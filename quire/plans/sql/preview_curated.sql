-- First ten curated rows ordered by every column, NULLs last.
SELECT * FROM curated_reviews
ORDER BY review_id NULLS LAST, book_id NULLS LAST, title NULLS LAST, author_id NULLS LAST, name NULLS LAST,
         user_id NULLS LAST, rating NULLS LAST, review_text NULLS LAST, language NULLS LAST,
         n_votes NULLS LAST, date_added NULLS LAST
LIMIT 10
