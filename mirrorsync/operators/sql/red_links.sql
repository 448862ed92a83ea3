-- Link targets that do not exist at the source.
WITH raw AS (
  SELECT site, title,
         unnest(regexp_extract_all(html, '(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"', 1)) AS x
  FROM articles WHERE html IS NOT NULL),
links AS (SELECT site, title, replace(regexp_replace(x, '#.*$', ''), '_', ' ') AS target FROM raw)
SELECT l.site, l.target, count(DISTINCT l.title) AS n_sources, count(*) AS n_links
FROM links l
WHERE NOT EXISTS (SELECT 1 FROM source_pages p WHERE p.site = l.site AND p.title = l.target)
GROUP BY l.site, l.target
