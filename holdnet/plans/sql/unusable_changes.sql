WITH d AS (SELECT DISTINCT ON (change_id) * FROM stake_changes),
r AS (SELECT *, CASE WHEN action NOT IN ('set', 'remove') THEN 'action'
                     WHEN action = 'set' AND (share IS NULL OR share < 0 OR share > 1) THEN 'share' END AS reason FROM d)
SELECT change_id, site, owner, owned, reason FROM r WHERE reason IS NOT NULL
