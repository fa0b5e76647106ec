WITH ends AS (
  SELECT site, owner AS company, false AS b FROM holdings
  UNION ALL
  SELECT site, owned, substr(kind, 1, 1) IN ('V', 'I') FROM holdings)
SELECT site, company, bool_or(b) AS is_boundary FROM ends GROUP BY site, company
