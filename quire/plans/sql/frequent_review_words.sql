-- Per rating, the twenty most frequent space-separated words of the Gold texts.
SELECT rating, rank_no, word, occurrences
FROM (SELECT rating, word, CAST(count(*) AS BIGINT) AS occurrences,
             CAST(row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, word) AS INTEGER) AS rank_no
      FROM (SELECT rating, unnest(string_split(review_text, ' ')) AS word FROM features_v1)
      WHERE word <> ''
      GROUP BY rating, word)
WHERE rank_no <= 20
