-- Stored aliases whose title no longer leads to the article that holds them.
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
  SELECT l.site, l.start AS title, r.to_title AS target
  FROM last l JOIN redirs r ON l.site = r.site AND l.cur = r.title
  JOIN pages p ON p.site = r.site AND p.title = r.to_title
  WHERE l.hops < 10 AND NOT p.is_redirect),
held AS (
  SELECT DISTINCT a.site, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment, a.title
  FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
  WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
classified AS (
  SELECT h.site, h.alias, h.fragment, h.title,
         CASE WHEN p.title IS NOT NULL AND NOT p.is_redirect THEN h.alias
              ELSE v.target END AS resolves_to,
         CASE WHEN p.title IS NULL THEN 'missing'
              WHEN NOT p.is_redirect AND h.alias <> h.title THEN 'now_a_page'
              WHEN p.is_redirect AND v.target IS NULL THEN 'broken'
              WHEN p.is_redirect AND v.target <> h.title THEN 'moved' END AS status
  FROM held h
  LEFT JOIN pages p ON p.site = h.site AND p.title = h.alias
  LEFT JOIN resolved v ON v.site = h.site AND v.title = h.alias)
SELECT * FROM classified WHERE status IS NOT NULL
