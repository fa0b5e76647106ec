WITH RECURSIVE pr AS (SELECT source AS s FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
d1 AS (SELECT DISTINCT ON (change_id) *, substr(kind, 1, 1) AS k FROM stake_changes),
v1 AS (SELECT * FROM d1 WHERE (action = 'remove' OR (action = 'set' AND share IS NOT NULL AND share >= 0 AND share <= 1))
         AND effective_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
w1 AS (SELECT site, owner, owned, k AS kind, arg_max(action, (effective_at, received_at, change_id)) AS action,
               arg_max(share, (effective_at, received_at, change_id)) AS share FROM v1 GROUP BY site, owner, owned, k),
reg1 AS (
  SELECT hh.site, hh.owner, hh.owned, hh.share, substr(hh.kind, 1, 1) AS kind FROM holdings hh
  WHERE NOT EXISTS (SELECT 1 FROM w1 ww WHERE ww.site = hh.site AND ww.owner = hh.owner AND ww.owned = hh.owned
                    AND ww.kind = substr(hh.kind, 1, 1))
  UNION ALL SELECT site, owner, owned, share, kind FROM w1 WHERE action = 'set'),
g1 AS (SELECT owner, owned, sum(share) AS share FROM reg1
         WHERE kind IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
st1(round, ids, added) AS (
  SELECT 0, [(SELECT s FROM pr)], [(SELECT s FROM pr)]
  UNION ALL
  SELECT round + 1, list_concat(ids, nxt), nxt FROM (
    SELECT round, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g1 WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st1)
  WHERE nxt IS NOT NULL),
cs1 AS (SELECT unnest(added) AS company FROM st1 WHERE round > 0),
d2 AS (SELECT DISTINCT ON (change_id) *, substr(kind, 1, 1) AS k FROM stake_changes),
v2 AS (SELECT * FROM d2 WHERE (action = 'remove' OR (action = 'set' AND share IS NOT NULL AND share >= 0 AND share <= 1))
         AND effective_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
w2 AS (SELECT site, owner, owned, k AS kind, arg_max(action, (effective_at, received_at, change_id)) AS action,
               arg_max(share, (effective_at, received_at, change_id)) AS share FROM v2 GROUP BY site, owner, owned, k),
reg2 AS (
  SELECT hh.site, hh.owner, hh.owned, hh.share, substr(hh.kind, 1, 1) AS kind FROM holdings hh
  WHERE NOT EXISTS (SELECT 1 FROM w2 ww WHERE ww.site = hh.site AND ww.owner = hh.owner AND ww.owned = hh.owned
                    AND ww.kind = substr(hh.kind, 1, 1))
  UNION ALL SELECT site, owner, owned, share, kind FROM w2 WHERE action = 'set'),
g2 AS (SELECT owner, owned, sum(share) AS share FROM reg2
         WHERE kind IN ('N', 'V') AND share IS NOT NULL AND owner <> owned GROUP BY ALL),
st2(round, ids, added) AS (
  SELECT 0, [(SELECT s FROM pr)], [(SELECT s FROM pr)]
  UNION ALL
  SELECT round + 1, list_concat(ids, nxt), nxt FROM (
    SELECT round, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g2 WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st2)
  WHERE nxt IS NOT NULL),
cs2 AS (SELECT unnest(added) AS company FROM st2 WHERE round > 0)
SELECT (SELECT s FROM pr) AS source, company, 'gained' AS change FROM cs2 WHERE company NOT IN (SELECT company FROM cs1)
UNION ALL SELECT (SELECT s FROM pr), company, 'lost' FROM cs1 WHERE company NOT IN (SELECT company FROM cs2)
