SELECT site, owner, owned, CAST(share AS DECIMAL(18,12)) AS share
FROM holdings
WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL
