-- Manifest rows with the chosen render, if any.
WITH RECURSIVE
pages AS (SELECT DISTINCT site, title, is_redirect, revid, namespace FROM source_pages),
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
chains AS (
  SELECT l.site, l.start AS title, r.to_title,
         CASE WHEN l.hops >= 10 THEN 'failed'
              WHEN r.to_title IS NULL THEN 'no_edge'
              WHEN p.title IS NULL THEN 'dangling'
              WHEN NOT p.is_redirect THEN 'resolved'
              ELSE 'failed' END AS status
  FROM last l JOIN redirs r ON l.site = r.site AND l.cur = r.title
  LEFT JOIN pages p ON p.site = r.site AND p.title = r.to_title),
rlog AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM render_log),
renders AS (
  SELECT fetch_id, site, fetched_at, json_extract_string(j, '$.parse.title') AS title,
         json_extract(j, '$.parse.revid')::BIGINT AS revid,
         json_extract_string(j, '/parse/text/*') AS html
  FROM rlog
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.parse') = 'OBJECT'
    AND json_type(j, '$.parse.title') = 'VARCHAR'
    AND json_type(j, '$.parse.revid') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '/parse/text/*') = 'VARCHAR'),
chosen AS (
  SELECT site, title, revid, fetch_id, html FROM (
    SELECT *, row_number() OVER (PARTITION BY site, title, revid
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM renders)
  WHERE rn = 1),
req AS (SELECT DISTINCT site, title FROM source_pages WHERE namespace = 0),
routed AS (
  SELECT q.site, q.title,
         CASE WHEN p.title IS NULL THEN 'not_found'
              WHEN NOT p.is_redirect THEN NULL
              WHEN c.status = 'failed' THEN 'failed_redirect'
              WHEN c.status IN ('no_edge', 'dangling') THEN 'error' END AS early,
         CASE WHEN p.is_redirect AND c.status = 'no_edge' THEN 'redirect without edge'
              WHEN p.is_redirect AND c.status = 'dangling' THEN 'dangling redirect' END AS early_reason,
         CASE WHEN p.title IS NOT NULL AND NOT p.is_redirect THEN q.title
              WHEN p.is_redirect AND c.status = 'resolved' THEN c.to_title END AS target
  FROM req q LEFT JOIN pages p ON p.site = q.site AND p.title = q.title
  LEFT JOIN chains c ON c.site = q.site AND c.title = q.title),
targets AS (
  SELECT t.site, t.target, t.first_title, p.revid AS source_revid, a.revid AS stored_revid,
         a.title IS NOT NULL AS is_stored,
         EXISTS (SELECT 1 FROM chosen x WHERE x.site = t.site AND x.title = t.target
                 AND x.revid = p.revid) AS has_render,
         coalesce(a.revid = p.revid, false) AS current
  FROM (SELECT site, target, arg_min(title, encode(title)) AS first_title
        FROM routed WHERE target IS NOT NULL GROUP BY site, target) t
  JOIN pages p ON p.site = t.site AND p.title = t.target
  LEFT JOIN articles a ON a.site = t.site AND a.title = t.target),
outcomes AS (
  SELECT r.site, r.title, r.target,
         CASE WHEN r.early IS NOT NULL THEN r.early
              WHEN t.current THEN 'up_to_date'
              WHEN NOT t.has_render THEN 'error'
              WHEN r.title <> t.first_title THEN 'up_to_date'
              WHEN NOT t.is_stored THEN 'new'
              ELSE 'updated' END AS outcome,
         CASE WHEN r.early IS NOT NULL THEN r.early_reason
              WHEN NOT t.current AND NOT t.has_render THEN 'missing render' END AS reason,
         t.stored_revid, t.source_revid
  FROM routed r LEFT JOIN targets t ON t.site = r.site AND t.target = r.target)
SELECT t.site, t.target AS title, t.source_revid AS revid, x.fetch_id IS NOT NULL AS has_render, x.html
FROM targets t LEFT JOIN chosen x ON x.site = t.site AND x.title = t.target AND x.revid = t.source_revid
WHERE NOT t.current
