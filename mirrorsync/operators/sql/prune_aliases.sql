-- Normalised alias lists without bare aliases shadowed by a fragment alias.
WITH flat AS (
  SELECT DISTINCT a.site, a.title, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment
  FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
  WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
counted AS (SELECT site, title, count(*) AS n_norm FROM flat GROUP BY site, title),
kept AS (
  SELECT f.* FROM flat f
  WHERE f.fragment IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM flat g WHERE g.site = f.site AND g.title = f.title
      AND g.alias = f.alias AND g.fragment IS NOT NULL)),
lists AS (
  SELECT site, title,
         list({'title': alias, 'fragment': fragment} ORDER BY alias, fragment NULLS FIRST) AS aliases,
         count(*) AS n_kept
  FROM kept GROUP BY site, title)
SELECT a.site, a.title,
       coalesce(l.aliases, []::STRUCT(title VARCHAR, fragment VARCHAR)[]) AS aliases,
       (coalesce(c.n_norm, 0) - coalesce(l.n_kept, 0))::INTEGER AS n_dropped
FROM articles a
LEFT JOIN lists l ON l.site = a.site AND l.title = a.title
LEFT JOIN counted c ON c.site = a.site AND c.title = a.title
