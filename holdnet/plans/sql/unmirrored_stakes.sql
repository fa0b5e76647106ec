WITH p AS (
  SELECT owner, owned,
         count(*) FILTER (WHERE substr(kind, 1, 1) = 'V') AS v_rows,
         count(*) FILTER (WHERE substr(kind, 1, 1) = 'I') AS i_rows,
         CAST(sum(share) FILTER (WHERE substr(kind, 1, 1) = 'V') AS DECIMAL(28,12)) AS v_share,
         CAST(sum(share) FILTER (WHERE substr(kind, 1, 1) = 'I') AS DECIMAL(28,12)) AS i_share
  FROM holdings WHERE substr(kind, 1, 1) IN ('V', 'I') GROUP BY owner, owned),
s AS (
  SELECT *, CASE WHEN i_rows = 0 THEN 'missing_incoming' WHEN v_rows = 0 THEN 'missing_outgoing'
                 WHEN v_rows <> i_rows OR v_share IS DISTINCT FROM i_share THEN 'share_mismatch' END AS status
  FROM p)
SELECT owner, owned, v_rows, i_rows, v_share, i_share, status FROM s WHERE status IS NOT NULL
