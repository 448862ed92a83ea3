-- Stored alias lists merged with the aliases every resolved redirect brings.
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
paths AS (
  SELECT DISTINCT v.site, v.target AS title, w.cur AS alias, r.fragment
  FROM resolved v JOIN walk w ON w.site = v.site AND w.start = v.start
  JOIN redirs r ON r.site = w.site AND r.title = w.cur),
stored AS (
  SELECT DISTINCT a.site, a.title, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment
  FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
  WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL),
gains AS (
  SELECT DISTINCT p.site, p.title FROM paths p
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.site = p.site AND s.title = p.title
                    AND s.alias = p.alias AND s.fragment IS NOT DISTINCT FROM p.fragment)),
merged_flat AS (SELECT * FROM stored UNION SELECT * FROM paths),
merged_kept AS (
  SELECT m.* FROM merged_flat m
  WHERE m.fragment IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM merged_flat g WHERE g.site = m.site AND g.title = m.title
      AND g.alias = m.alias AND g.fragment IS NOT NULL)),
merged AS (
  SELECT site, title, list({'title': alias, 'fragment': fragment}
                           ORDER BY encode(alias), encode(fragment) NULLS FIRST) AS aliases
  FROM merged_kept GROUP BY site, title),
kept AS (
  SELECT site, title, list({'title': alias, 'fragment': fragment}
                           ORDER BY encode(alias), encode(fragment) NULLS FIRST) AS aliases
  FROM stored GROUP BY site, title)
SELECT a.site, a.title,
       CASE WHEN g.title IS NOT NULL THEN m.aliases
            ELSE coalesce(k.aliases, []::STRUCT(title VARCHAR, fragment VARCHAR)[]) END AS aliases,
       g.title IS NOT NULL AS changed
FROM articles a
LEFT JOIN gains g ON g.site = a.site AND g.title = a.title
LEFT JOIN merged m ON m.site = a.site AND m.title = a.title
LEFT JOIN kept k ON k.site = a.site AND k.title = a.title
