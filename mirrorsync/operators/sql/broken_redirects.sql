-- Listed redirects that do not resolve, with the cause.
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
classified AS (
  SELECT l.site, l.start AS title, r.to_title,
         CASE WHEN l.hops >= 10 THEN 'loop_or_too_long'
              WHEN r.to_title IS NULL THEN 'no_edge'
              WHEN p.title IS NULL THEN 'dangling'
              WHEN NOT p.is_redirect THEN 'resolved'
              ELSE 'loop_or_too_long' END AS problem
  FROM last l JOIN redirs r ON l.site = r.site AND l.cur = r.title
  LEFT JOIN pages p ON p.site = r.site AND p.title = r.to_title)
SELECT site, title, problem,
       CASE WHEN problem = 'dangling' THEN to_title END AS missing_title
FROM classified WHERE problem <> 'resolved'
