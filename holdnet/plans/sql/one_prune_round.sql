WITH pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
sg AS (
  SELECT site, owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
bnd AS (SELECT DISTINCT site, owned AS company FROM holdings WHERE substr(kind, 1, 1) IN ('V', 'I')),
ends AS (
  SELECT site, owned AS company, share AS in_share, owner AS holder, false AS out FROM sg
  UNION ALL SELECT site, owner, NULL, NULL, true FROM sg),
prof AS (
  SELECT site, company, coalesce(sum(in_share), 0) AS held, max(in_share) AS top_share, bool_or(out) AS owns_any,
         max(CASE WHEN holder = (SELECT s FROM pr) THEN in_share END) AS s_share
  FROM ends GROUP BY site, company),
roles AS (
  SELECT p.site, p.company, CASE
    WHEN b.company IS NOT NULL OR p.company = (SELECT s FROM pr) OR p.company = (SELECT t FROM pr) THEN 'protected'
    WHEN NOT owns_any OR held <= 0.5 THEN 'removable'
    WHEN (top_share > 0.5 AND held - top_share <= 0.5) OR coalesce(s_share > 0.5, false) THEN 'absorbable'
    ELSE 'kept' END AS role
  FROM prof p LEFT JOIN bnd b ON p.site = b.site AND p.company = b.company)
SELECT g.site, g.owner, g.owned, g.share FROM sg g
WHERE NOT EXISTS (SELECT 1 FROM roles r WHERE r.site = g.site AND r.company = g.owner AND r.role = 'removable')
  AND NOT EXISTS (SELECT 1 FROM roles r WHERE r.site = g.site AND r.company = g.owned AND r.role = 'removable')
