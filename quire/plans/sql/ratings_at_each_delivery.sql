-- Current review versions at the arrival of each feed file.
SELECT file_name, timezone('UTC', arrived) AS arrived_at,
       CAST(count(rating) AS BIGINT) AS reviews,
       CAST(count_if(coalesce(place > 1, false)) AS BIGINT) AS edited, avg(rating) AS avg_rating
FROM (SELECT file_name, min(received_at) AS arrived FROM review_feed GROUP BY file_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY review_id ORDER BY valid_from NULLS FIRST) AS place
           FROM review_version_history)
  ON (valid_from IS NULL OR valid_from <= timezone('UTC', arrived))
 AND (is_current OR valid_to > timezone('UTC', arrived))
GROUP BY file_name, arrived
