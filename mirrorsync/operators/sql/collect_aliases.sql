-- Per final page, the redirect titles on resolved chains with their own fragments.
WITH RECURSIVE
pages AS (SELECT DISTINCT site, title, is_redirect FROM source_pages),
edges AS (
  SELECT site, from_title AS title, to_title, nullif(fragment, '') AS fragment
  FROM (SELECT *, row_number() OVER (PARTITION BY site, from_title
                                     ORDER BY to_title, fragment NULLS FIRST) AS rn
        FROM redirect_edges) WHERE rn = 1),
redirs AS (
  SELECT p.site, p.title, e.to_title, e.fragment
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
resolved AS (
  SELECT l.site, l.start, r.to_title AS target
  FROM last l JOIN redirs r ON l.site = r.site AND l.cur = r.title
  JOIN pages p ON p.site = r.site AND p.title = r.to_title
  WHERE l.hops < 10 AND NOT p.is_redirect),
chain AS (
  SELECT DISTINCT v.site, v.target, w.cur AS alias, r.fragment
  FROM resolved v JOIN walk w ON w.site = v.site AND w.start = v.start
  JOIN redirs r ON r.site = w.site AND r.title = w.cur)
SELECT site, target AS title,
       list({'title': alias, 'fragment': fragment} ORDER BY alias, fragment NULLS FIRST) AS aliases
FROM chain GROUP BY site, target
