SELECT site, owner, owned, CAST(sum(share) AS DECIMAL(28,12)) AS share, count(*) AS row_count
FROM holdings
WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL
GROUP BY site, owner, owned
