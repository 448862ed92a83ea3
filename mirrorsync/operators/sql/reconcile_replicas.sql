-- One clean row per title: the winner's content and the union of all aliases.
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1),
win AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY site, title
            ORDER BY revid DESC NULLS LAST, replica_rank, encode(version_id)) AS pos FROM v)
        WHERE pos = 1),
flat AS (
  SELECT DISTINCT v.site, v.title, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment
  FROM v, unnest(v.aliases) AS u(x) WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
lists AS (SELECT site, title,
                 list({'title': alias, 'fragment': fragment}
                      ORDER BY encode(alias), fragment NULLS FIRST) AS aliases
          FROM flat GROUP BY site, title),
counts AS (SELECT site, title, count(*) AS n_versions FROM v GROUP BY site, title)
SELECT w.site, w.title, w.version_id, w.revid, w.html,
       coalesce(l.aliases, []::STRUCT(title VARCHAR, fragment VARCHAR)[]) AS aliases,
       c.n_versions, c.n_versions - 1 AS discarded
FROM win w JOIN counts c ON c.site = w.site AND c.title = w.title
LEFT JOIN lists l ON l.site = w.site AND l.title = w.title
