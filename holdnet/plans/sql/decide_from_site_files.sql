WITH RECURSIVE pr AS (SELECT source AS s, target AS t FROM control_questions WHERE source <> target ORDER BY question_id LIMIT 1),
l AS (
  SELECT path, line_no, line,
         regexp_extract(path, '([^/]*)$', 1) AS name,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_replace(line, '\r$', '') AS body
  FROM site_lines),
v AS (
  SELECT *, string_split(body, ',') AS f FROM l
  WHERE NOT (starts_with(name, '_') OR starts_with(name, '.')) AND NOT regexp_matches(body, '^\s*$')),
c AS (
  SELECT *, CASE
    WHEN len(f) < 4 THEN 'fields'
    WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS HUGEINT) <= 9223372036854775807, false) THEN 'owner'
    WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS HUGEINT) <= 9223372036854775807, false) THEN 'owned'
    WHEN NOT coalesce(regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND TRY_CAST(f[3] AS DECIMAL(38,18)) BETWEEN 0 AND 1, false) THEN 'share'
    WHEN substr(f[4], 1, 1) NOT IN ('N', 'V', 'I') THEN 'kind' END AS reason
  FROM v),
up AS (SELECT min(folder) AS f FROM c WHERE folder <> ''),
rows AS (SELECT CAST(f[1] AS BIGINT) AS owner, CAST(f[2] AS BIGINT) AS owned,
                CAST(round(TRY_CAST(f[3] AS DECIMAL(38,18)), 12) AS DECIMAL(18,12)) AS share, substr(f[4], 1, 1) AS kind
         FROM c WHERE reason IS NULL AND folder = (SELECT f FROM up)),
g AS (SELECT owner, owned, sum(share) AS share FROM rows WHERE kind IN ('N', 'V') AND owner <> owned GROUP BY ALL),
st(round, ids, added) AS (
  SELECT 0, [(SELECT s FROM pr)], [(SELECT s FROM pr)]
  UNION ALL
  SELECT round + 1, list_concat(ids, nxt), nxt FROM (
    SELECT round, ids, (SELECT list(owned) FROM (
      SELECT owned FROM g WHERE list_contains(ids, owner) AND NOT list_contains(ids, owned)
      GROUP BY owned HAVING sum(share) > 0.5)) AS nxt FROM st)
  WHERE nxt IS NOT NULL),
cs AS (SELECT unnest(added) AS company FROM st WHERE round > 0)
SELECT s AS source, t AS target, s = t OR t IN (SELECT company FROM cs) AS controls FROM pr
