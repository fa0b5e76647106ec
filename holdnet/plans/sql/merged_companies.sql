SELECT DISTINCT company, false AS is_boundary
FROM (SELECT owner AS company FROM holdings UNION ALL SELECT owned FROM holdings)
