WITH listed AS (
  SELECT DISTINCT site, company FROM (SELECT site, owner AS company FROM holdings UNION ALL SELECT site, owned FROM holdings)),
shared AS (SELECT company FROM listed GROUP BY company HAVING count(*) > 1),
bnd AS (SELECT DISTINCT site, owned AS company FROM holdings WHERE substr(kind, 1, 1) IN ('V', 'I'))
SELECT l.site, l.company FROM listed l
WHERE l.company IN (SELECT company FROM shared)
  AND NOT EXISTS (SELECT 1 FROM bnd b WHERE b.site = l.site AND b.company = l.company)
