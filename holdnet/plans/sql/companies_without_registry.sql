WITH ends AS (
  SELECT site, unnest(list_distinct([owner, owned])) AS company FROM holdings)
SELECT company, count(*) AS row_count, count(DISTINCT site) AS sites
FROM ends WHERE company NOT IN (SELECT company_id FROM firms) GROUP BY company
