WITH d AS (SELECT DISTINCT ON (change_id) *, substr(kind, 1, 1) AS k FROM stake_changes),
v AS (SELECT * FROM d WHERE (action = 'remove' OR (action = 'set' AND share IS NOT NULL AND share >= 0 AND share <= 1))),
w AS (SELECT site, owner, owned, k AS kind, arg_max(action, (effective_at, received_at, change_id)) AS action,
             arg_max(share, (effective_at, received_at, change_id)) AS share, max(effective_at) AS effective_at
      FROM v GROUP BY site, owner, owned, k),
h AS (SELECT site, owner, owned, share, substr(kind, 1, 1) AS kind, filed_at FROM holdings)
SELECT h.site, h.owner, h.owned, h.share, h.kind, h.filed_at FROM h
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.site = h.site AND w.owner = h.owner AND w.owned = h.owned AND w.kind = h.kind)
UNION ALL
SELECT site, owner, owned, CAST(share AS DECIMAL(18,12)), kind, effective_at FROM w WHERE action = 'set'
