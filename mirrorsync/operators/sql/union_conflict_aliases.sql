-- Alias union over all versions of each conflicted title.
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1),
conflicted AS (SELECT site, title FROM v GROUP BY site, title HAVING count(*) > 1),
flat AS (
  SELECT DISTINCT v.site, v.title, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment
  FROM v, unnest(v.aliases) AS u(x) WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
lists AS (SELECT site, title,
                 list({'title': alias, 'fragment': fragment}
                      ORDER BY encode(alias), fragment NULLS FIRST) AS aliases
          FROM flat GROUP BY site, title)
SELECT c.site, c.title, coalesce(l.aliases, []::STRUCT(title VARCHAR, fragment VARCHAR)[]) AS aliases
FROM conflicted c LEFT JOIN lists l ON l.site = c.site AND l.title = c.title
