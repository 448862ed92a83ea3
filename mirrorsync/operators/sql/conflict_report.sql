-- Per conflicted title: extra versions and revisions, aliases gained, default win.
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1),
flat AS (
  SELECT DISTINCT v.site, v.title, v.version_id, u.x.title AS alias,
         nullif(u.x.fragment, '') AS fragment
  FROM v, unnest(v.aliases) AS u(x) WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
union_size AS (SELECT site, title, count(*) AS n FROM
               (SELECT DISTINCT site, title, alias, fragment FROM flat) GROUP BY site, title),
per_version AS (SELECT site, title, version_id, count(*) AS n FROM flat
                GROUP BY site, title, version_id),
win AS (SELECT site, title, version_id FROM (
          SELECT *, row_number() OVER (PARTITION BY site, title
            ORDER BY revid DESC NULLS LAST, replica_rank, encode(version_id)) AS pos FROM v)
        WHERE pos = 1),
dflt AS (SELECT site, title, version_id FROM (
          SELECT *, row_number() OVER (PARTITION BY site, title
            ORDER BY replica_rank, encode(version_id)) AS pos FROM v) WHERE pos = 1),
counts AS (SELECT site, title, count(*) AS n_versions, count(DISTINCT revid) AS n_revids
           FROM v GROUP BY site, title HAVING count(*) > 1)
SELECT c.site, c.title, c.n_versions - 1 AS extra_versions,
       greatest(c.n_revids - 1, 0) AS extra_revids,
       coalesce(u.n, 0) - coalesce(pv.n, 0) AS aliases_gained,
       w.version_id = d.version_id AS won_by_default
FROM counts c
JOIN win w ON w.site = c.site AND w.title = c.title
JOIN dflt d ON d.site = c.site AND d.title = c.title
LEFT JOIN union_size u ON u.site = c.site AND u.title = c.title
LEFT JOIN per_version pv ON pv.site = d.site AND pv.title = d.title AND pv.version_id = d.version_id
