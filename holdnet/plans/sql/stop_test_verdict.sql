WITH pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
x AS (SELECT s AS source, t AS target,
  s = t OR coalesce((SELECT bool_or(share > 0.5) FROM g WHERE owner = s AND owned = t), false) AS direct,
  coalesce((SELECT bool_or(share > 0.5) FROM g WHERE owner = s), false) AS has_major,
  coalesce((SELECT sum(share) FROM g WHERE owned = t), 0) > 0.5 AS controllable FROM pr)
SELECT source, target, direct OR NOT has_major OR NOT controllable AS decided,
  CASE WHEN direct THEN true WHEN NOT has_major OR NOT controllable THEN false END AS controls FROM x
