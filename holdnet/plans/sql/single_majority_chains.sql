WITH RECURSIVE pr AS (SELECT source AS s FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned
  GROUP BY owner, owned HAVING sum(share) > 0.5),
walk(company, depth) AS (
  SELECT (SELECT s FROM pr), 0
  UNION
  SELECT g.owned, w.depth + 1 FROM walk w JOIN g ON g.owner = w.company
  WHERE w.depth < (SELECT count(*) FROM g))
SELECT (SELECT s FROM pr) AS source, company, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE company <> (SELECT s FROM pr) GROUP BY company
