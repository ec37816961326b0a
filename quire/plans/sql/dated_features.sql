-- Gold reviews with the instant of date_added.
SELECT review_id, book_id, n_votes,
       CASE WHEN regexp_matches(date_added, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ')
            THEN try_strptime(substring(date_added, 5), '%b %d %H:%M:%S %z %Y') END AS ts
FROM features_v1
