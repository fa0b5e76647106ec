WITH st AS (SELECT site, owner, owned FROM holdings WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL),
c AS (SELECT site, count(DISTINCT company) AS companies
      FROM (SELECT site, owner AS company FROM st UNION ALL SELECT site, owned FROM st) GROUP BY site),
r AS (SELECT site, count(*) AS stake_rows, count(DISTINCT (owner, owned)) AS stake_pairs FROM st GROUP BY site)
SELECT site, companies, stake_rows, stake_pairs FROM c JOIN r USING (site)
