WITH RECURSIVE g AS (
  SELECT owner, owned, sum(share) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
src AS (SELECT DISTINCT source FROM control_questions),
st(source, ids, added) AS (
  SELECT source, [source], [source] FROM src
  UNION ALL
  SELECT source, list_concat(ids, nxt), nxt FROM (
    SELECT source, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st)
  WHERE nxt IS NOT NULL),
cs AS (SELECT DISTINCT source, unnest(added) AS company FROM st)
SELECT q.question_id, q.source, q.target,
       q.source = q.target OR EXISTS (SELECT 1 FROM cs WHERE cs.source = q.source AND cs.company = q.target) AS controls
FROM control_questions q
