-- Per Bronze file: lines, accepted and rejected lines, redeliveries, arrival span.
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(reason IS NULL) AS BIGINT) AS accepted,
       CAST(count_if(coalesce(reason = 'not_object', false)) AS BIGINT) AS not_object,
       CAST(count_if(coalesce(reason = 'bad_type', false)) AS BIGINT) AS bad_type,
       CAST(count_if(seq_no > first_seq) AS BIGINT) AS redelivered,
       timezone('UTC', min(received_at)) AS first_received,
       timezone('UTC', max(received_at)) AS last_received
FROM (SELECT *, min(seq_no) OVER (PARTITION BY line) AS first_seq FROM feed_classified)
GROUP BY file_name
