-- Inbound links per listed page, links to redirects credited to their final page.
WITH RECURSIVE
pages AS (SELECT DISTINCT site, title, is_redirect FROM source_pages),
edges AS (
  SELECT site, from_title AS title, to_title
  FROM (SELECT *, row_number() OVER (PARTITION BY site, from_title
                                     ORDER BY to_title, fragment NULLS FIRST) AS rn
        FROM redirect_edges) WHERE rn = 1),
redirs AS (
  SELECT p.site, p.title, e.to_title
  FROM pages p LEFT JOIN edges e ON p.site = e.site AND p.title = e.title
  WHERE p.is_redirect),
walk(site, start, cur, hops) AS (
  SELECT site, title, title, 0 FROM redirs
  UNION ALL
  SELECT w.site, w.start, r.to_title, w.hops + 1
  FROM walk w JOIN redirs r ON w.site = r.site AND w.cur = r.title
  JOIN redirs n ON n.site = r.site AND n.title = r.to_title
  WHERE w.hops < 10),
last AS (SELECT site, start, arg_max(cur, hops) AS cur, max(hops) AS hops
         FROM walk GROUP BY site, start),
finals AS (
  SELECT site, title, title AS final FROM pages WHERE NOT is_redirect
  UNION ALL
  SELECT l.site, l.start, r.to_title
  FROM last l JOIN redirs r ON l.site = r.site AND l.cur = r.title
  JOIN pages p ON p.site = r.site AND p.title = r.to_title
  WHERE l.hops < 10 AND NOT p.is_redirect),
raw AS (
  SELECT site, title,
         unnest(regexp_extract_all(html, '(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"', 1)) AS x
  FROM articles WHERE html IS NOT NULL),
links AS (SELECT site, title, replace(regexp_replace(x, '#.*$', ''), '_', ' ') AS target FROM raw)
SELECT f.site, f.final AS title, count(*) AS n_links, count(DISTINCT l.title) AS n_sources
FROM links l JOIN finals f ON f.site = l.site AND f.title = l.target
GROUP BY f.site, f.final
