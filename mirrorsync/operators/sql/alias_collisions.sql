-- Alias titles claimed by two or more stored articles.
WITH pairs AS (
  SELECT DISTINCT a.site, u.x.title AS alias, a.title
  FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
  WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL)
SELECT site, alias, count(*) AS n_articles, list(title ORDER BY encode(title)) AS titles
FROM pairs GROUP BY site, alias HAVING count(*) > 1
