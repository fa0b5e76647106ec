WITH sg AS (
  SELECT site, owner, owned, CAST(sum(share) AS DECIMAL(18,12)) AS share FROM holdings
  WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
ends AS (
  SELECT site, owned AS company, share AS in_share, owner AS holder, false AS out FROM sg
  UNION ALL SELECT site, owner, NULL, NULL, true FROM sg),
prof AS (
  SELECT site, company, CAST(coalesce(sum(in_share), 0) AS DECIMAL(28,12)) AS held_share,
         coalesce(max(in_share) > 0.5, false) AS has_majority_holder, bool_or(out) AS owns_any,
         max(in_share) AS top_share,
         arg_min(holder, (-in_share, holder)) FILTER (WHERE in_share IS NOT NULL) AS top_holder
  FROM ends GROUP BY site, company)
SELECT site, company, held_share, has_majority_holder, owns_any,
       CAST(top_share AS DECIMAL(18,12)) AS top_share, top_holder FROM prof
