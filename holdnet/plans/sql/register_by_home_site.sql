-- Every stake filed at the homes of its companies: one N row within a home, a V and an I row between two.
WITH named AS (
    SELECT company, min(site) AS site
    FROM (SELECT site, owner AS company FROM holdings UNION ALL SELECT site, owned FROM holdings)
    GROUP BY company
),
homes AS (
    SELECT n.company, coalesce(f.home_site, n.site) AS home
    FROM named n LEFT JOIN firms f ON f.company_id = n.company
),
placed AS (
    SELECT h.owner, h.owned, h.share, a.home AS owner_home, b.home AS owned_home
    FROM holdings h JOIN homes a ON a.company = h.owner JOIN homes b ON b.company = h.owned
    WHERE substr(h.kind, 1, 1) IN ('N', 'V') AND h.share IS NOT NULL
)
SELECT owner_home AS site, owner, owned, share, CASE WHEN owner_home = owned_home THEN 'N' ELSE 'V' END AS kind FROM placed
UNION ALL
SELECT owned_home, owner, owned, share, 'I' FROM placed WHERE owner_home <> owned_home
