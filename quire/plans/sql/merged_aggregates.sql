-- Curated rows with per-book, per-author and overall word statistics.
SELECT c.*, bc.avg_rating_per_book, bc.review_count_per_book, aa.avg_rating AS author_avg_rating,
       w.min_words, w.max_words, w.avg_words, w.total_words
FROM curated_reviews c
LEFT JOIN book_review_counts bc ON bc.book_id = c.book_id
LEFT JOIN author_avg_rating aa ON aa.author_id = c.author_id
CROSS JOIN review_word_count_stats w
