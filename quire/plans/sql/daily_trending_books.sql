-- Per UTC arrival date, the ten books with most first-delivered lines.
SELECT arrival_date, rank_no, book_id, lines
FROM (SELECT CAST(received_at AS DATE) AS arrival_date, book_id, CAST(count(*) AS BIGINT) AS lines,
             CAST(row_number() OVER (PARTITION BY CAST(received_at AS DATE) ORDER BY count(*) DESC, book_id) AS INTEGER) AS rank_no
      FROM stream_ingest_review_feed WHERE book_id IS NOT NULL
      GROUP BY CAST(received_at AS DATE), book_id)
WHERE rank_no <= 10
