WITH g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(28,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL)
SELECT a.owner AS company_a, a.owned AS company_b, a.share AS share_ab, b.share AS share_ba,
       a.share > 0.5 AND b.share > 0.5 AS both_majority
FROM g a JOIN g b ON a.owner = b.owned AND a.owned = b.owner WHERE a.owner < a.owned
