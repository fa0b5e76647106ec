WITH pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL)
SELECT (SELECT s FROM pr) AS source, coalesce((SELECT bool_or(share > 0.5) FROM g WHERE owner = (SELECT s FROM pr)), false) AS has_majority
