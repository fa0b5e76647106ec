WITH fmt AS (
  SELECT site, owner, owned, share,
         regexp_replace(regexp_replace(CAST(share AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') AS w
  FROM holdings WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL),
ends AS (
  SELECT site, owner AS company, false AS b FROM holdings
  UNION ALL SELECT site, owned, substr(kind, 1, 1) IN ('V', 'I') FROM holdings),
lab AS (SELECT site, company, CASE WHEN bool_or(b) THEN 'X' ELSE 'N' END AS l FROM ends GROUP BY ALL)
SELECT site, 'stake' AS section, CAST(owner AS VARCHAR) || ' owns ' || w || ' of ' || CAST(owned AS VARCHAR) AS line FROM fmt
UNION ALL
SELECT site, 'company', '(' || CAST(company AS VARCHAR) || ',' || l || ')' FROM lab
