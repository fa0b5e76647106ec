SELECT owner, owned, CAST(sum(share) AS DECIMAL(28,12)) AS share
FROM holdings
WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL AND owner <> owned
GROUP BY owner, owned
