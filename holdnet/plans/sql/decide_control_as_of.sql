WITH RECURSIVE pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
d AS (SELECT DISTINCT ON (change_id) *, substr(kind, 1, 1) AS k FROM stake_changes),
v AS (SELECT * FROM d WHERE (action = 'remove' OR (action = 'set' AND share IS NOT NULL AND share >= 0 AND share <= 1)) AND effective_at <= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
w AS (SELECT site, owner, owned, k AS kind, arg_max(action, (effective_at, received_at, change_id)) AS action,
             arg_max(share, (effective_at, received_at, change_id)) AS share
      FROM v GROUP BY site, owner, owned, k),
h AS (SELECT site, owner, owned, share, substr(kind, 1, 1) AS kind FROM holdings),
reg AS (
  SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.site = h.site AND w.owner = h.owner AND w.owned = h.owned AND w.kind = h.kind)
  UNION ALL SELECT site, owner, owned, share, kind FROM w WHERE action = 'set'),
g AS (SELECT owner, owned, sum(share) AS share FROM reg WHERE kind IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
st(round, ids, added) AS (
  SELECT 0, [(SELECT s FROM pr)], [(SELECT s FROM pr)]
  UNION ALL
  SELECT round + 1, list_concat(ids, nxt), nxt FROM (
    SELECT round, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st)
  WHERE nxt IS NOT NULL),
cs AS (SELECT unnest(added) AS company FROM st WHERE round > 0)
SELECT s AS source, t AS target, TIMESTAMPTZ '2025-10-01 00:00:00+00' AS as_of, s = t OR t IN (SELECT company FROM cs) AS controls FROM pr
