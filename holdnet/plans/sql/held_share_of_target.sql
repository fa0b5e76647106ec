WITH pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
h AS (SELECT CAST(coalesce((SELECT sum(share) FROM g WHERE owned = (SELECT t FROM pr)), 0) AS DECIMAL(28,12)) AS held_share)
SELECT (SELECT t FROM pr) AS target, held_share, held_share > 0.5 AS controllable FROM h
