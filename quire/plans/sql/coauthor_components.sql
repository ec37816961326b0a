-- Co-author components: each author's smallest reachable author id and the
-- component's size, by a reachability closure over shared books.
SELECT node AS author_id, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM (
  WITH RECURSIVE links AS (
         SELECT DISTINCT book_id, author_id FROM book_authors WHERE author_id IS NOT NULL),
       edges AS (
         SELECT DISTINCT x.author_id AS u, y.author_id AS v
         FROM links x JOIN links y ON x.book_id = y.book_id),
       reach(node, label) AS (
         SELECT u, v FROM edges
         UNION
         SELECT r.node, e.v FROM reach r JOIN edges e ON e.u = r.label)
  SELECT node, min(label) AS component FROM reach GROUP BY node)
