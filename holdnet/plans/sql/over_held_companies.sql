WITH g AS (
  SELECT owner, owned, sum(share) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL)
SELECT owned AS company, CAST(sum(share) AS DECIMAL(28,12)) AS held_share, count(DISTINCT owner) AS holders
FROM g GROUP BY owned HAVING sum(share) > 1
