WITH stakes AS (
    SELECT owner, owned, sum(share) AS share
    FROM holdings
    WHERE kind[1] IN ('N', 'V') AND share IS NOT NULL AND owner <> owned
    GROUP BY owner, owned
    HAVING sum(share) > 0
),
sizes AS (SELECT owner, sum(share) AS size FROM stakes GROUP BY owner),
pairs AS (
    SELECT a.owner AS a, b.owner AS b, count(*) AS common, sum(least(a.share, b.share)) AS least
    FROM stakes a JOIN stakes b ON a.owned = b.owned AND a.owner < b.owner
    GROUP BY a.owner, b.owner
)
SELECT a AS investor_a, b AS investor_b, common, least::DOUBLE / (x.size + y.size - least)::DOUBLE AS similarity
FROM pairs JOIN sizes x ON x.owner = a JOIN sizes y ON y.owner = b
WHERE least::DOUBLE / (x.size + y.size - least)::DOUBLE >= 0.8
