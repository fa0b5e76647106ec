WITH g AS (
  SELECT owner, owned, sum(share) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
o AS (
  SELECT owner, count(*) AS companies, CAST(sum(share) AS DECIMAL(28,12)) AS total_share,
         count(*) FILTER (WHERE share > 0.5) AS majorities FROM g GROUP BY owner)
SELECT CAST(row_number() OVER (ORDER BY companies DESC, owner) AS INTEGER) AS rank, owner, companies, total_share, majorities
FROM o ORDER BY companies DESC, owner LIMIT 100
