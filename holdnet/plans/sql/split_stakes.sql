SELECT site, owner, owned, substr(kind, 1, 1) AS kind, count(*) AS row_count,
       CAST(sum(share) AS DECIMAL(28,12)) AS share,
       count(*) - count(DISTINCT {'s': share, 'f': filed_at}) AS identical_rows
FROM holdings GROUP BY site, owner, owned, substr(kind, 1, 1) HAVING count(*) > 1
