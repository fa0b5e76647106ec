SELECT site, owner AS company, count(*) AS row_count, CAST(sum(share) AS DECIMAL(28,12)) AS share
FROM holdings WHERE owner = owned GROUP BY site, owner
