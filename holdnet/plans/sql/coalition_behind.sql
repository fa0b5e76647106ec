WITH RECURSIVE pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
st(round, ids, added) AS (
  SELECT 0, [(SELECT s FROM pr)], [(SELECT s FROM pr)]
  UNION ALL
  SELECT round + 1, list_concat(ids, nxt), nxt FROM (
    SELECT round, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st)
  WHERE nxt IS NOT NULL),
cs AS (SELECT unnest(added) AS company, CAST(round AS INTEGER) AS round FROM st WHERE round > 0),
h AS (SELECT CAST(coalesce(sum(share), 0) AS DECIMAL(28,12)) AS held, count(DISTINCT owner) AS holders FROM g
  WHERE owned = (SELECT t FROM pr) AND owner <> (SELECT t FROM pr)
    AND (owner = (SELECT s FROM pr) OR owner IN (SELECT company FROM cs)))
SELECT s AS source, t AS target, held, holders, s = t OR held > 0.5 AS controls FROM pr, h
