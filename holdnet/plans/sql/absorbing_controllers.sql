WITH RECURSIVE pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
g AS (
  SELECT owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
ends AS (
  SELECT owned AS company, share AS in_share, owner AS holder, false AS out FROM g
  UNION ALL SELECT owner, NULL, NULL, true FROM g),
prof AS (
  SELECT company, coalesce(sum(in_share), 0) AS held, max(in_share) AS top_share, bool_or(out) AS owns_any,
         arg_min(holder, (-in_share, holder)) FILTER (WHERE in_share IS NOT NULL) AS top_holder,
         max(CASE WHEN holder = (SELECT s FROM pr) THEN in_share END) AS s_share
  FROM ends GROUP BY company),
roles AS (
  SELECT company, CASE
    WHEN company = (SELECT s FROM pr) OR company = (SELECT t FROM pr) THEN 'protected'
    WHEN NOT owns_any OR held <= 0.5 THEN 'removable'
    WHEN (top_share > 0.5 AND held - top_share <= 0.5) OR coalesce(s_share > 0.5, false) THEN 'absorbable'
    ELSE 'kept' END AS role,
    CASE WHEN coalesce(s_share > 0.5, false) THEN (SELECT s FROM pr) ELSE top_holder END AS parent
  FROM prof),
walk(company, cur, steps) AS (
  SELECT company, parent, 1 FROM roles WHERE role = 'absorbable'
  UNION ALL
  SELECT w.company, r.parent, w.steps + 1 FROM walk w JOIN roles r ON r.company = w.cur
  WHERE r.role = 'absorbable' AND w.steps <= (SELECT count(*) FROM roles WHERE role = 'absorbable')),
ctl AS (
  SELECT w.company, w.cur AS controller FROM walk w JOIN roles r ON r.company = w.cur
  WHERE r.role IN ('kept', 'protected')),
moved AS (
  SELECT coalesce(k.company, c.controller) AS owner, g.owned, g.share FROM g
  JOIN roles d ON d.company = g.owned AND d.role IN ('kept', 'protected')
  LEFT JOIN roles k ON k.company = g.owner AND k.role IN ('kept', 'protected')
  LEFT JOIN ctl c ON c.company = g.owner
  WHERE k.company IS NOT NULL OR c.company IS NOT NULL)
SELECT company, controller FROM ctl
