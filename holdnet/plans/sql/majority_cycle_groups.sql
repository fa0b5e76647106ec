WITH RECURSIVE g AS (
  SELECT owner, owned FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned
  GROUP BY owner, owned HAVING sum(share) > 0.5),
r(a, b) AS (
  SELECT owner, owned FROM g
  UNION
  SELECT r.a, g.owned FROM r JOIN g ON g.owner = r.b),
m AS (SELECT r1.a, r1.b FROM r r1 JOIN r r2 ON r1.a = r2.b AND r1.b = r2.a)
SELECT a AS company, min(b) AS cycle_id, count(DISTINCT b) AS size FROM m GROUP BY a
