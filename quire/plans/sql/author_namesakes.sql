-- Stripped, lower-cased names held by two or more author_ids.
SELECT name_key, list_sort(list(author_id)) AS author_ids, CAST(count(*) AS BIGINT) AS authors
FROM (SELECT DISTINCT lower(trim(name, ' ')) AS name_key, author_id FROM authors WHERE name IS NOT NULL)
GROUP BY name_key HAVING count(*) >= 2
