WITH d AS (SELECT DISTINCT ON (change_id) *, substr(kind, 1, 1) AS k FROM stake_changes)
SELECT site, owner, owned, k AS kind, effective_at, count(*) AS changes,
       arg_max(change_id, (received_at, change_id)) AS winner,
       arg_max(action, (received_at, change_id)) AS winner_action
FROM d GROUP BY site, owner, owned, k, effective_at HAVING count(*) >= 2
