WITH x AS (SELECT * FROM holdings WHERE site = 's01'),
ends AS (
  SELECT owner AS company, false AS b FROM x
  UNION ALL SELECT owned, substr(kind, 1, 1) IN ('V', 'I') FROM x),
lab AS (SELECT company, CASE WHEN bool_or(b) THEN 'X' ELSE 'N' END AS l FROM ends GROUP BY ALL)
SELECT * FROM (VALUES
  ('header', '<?xml version="1.0" encoding="UTF-8"?>'),
  ('header', '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">'),
  ('header', '  <graph mode="static" defaultedgetype="directed">'),
  ('header', '    <nodes>'),
  ('edges', '    </nodes>'),
  ('edges', '    <edges>'),
  ('footer', '    </edges>'),
  ('footer', '  </graph>'),
  ('footer', '</gexf>')) AS t(section, line)
UNION ALL
SELECT 'nodes', '      <node id="' || CAST(company AS VARCHAR) || '" label="' || l || '" />' FROM lab
UNION ALL
SELECT 'edges', '      <edge source="' || CAST(owner AS VARCHAR) || '" target="' || CAST(owned AS VARCHAR) || '" label="'
       || regexp_replace(regexp_replace(CAST(share AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') || '" />'
FROM x WHERE substr(kind, 1, 1) IN ('N', 'V') AND share IS NOT NULL
