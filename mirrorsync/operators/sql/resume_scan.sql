-- Listing pages left for the current session, from its last committed title.
WITH cur AS (SELECT * FROM sync_sessions ORDER BY created_at DESC, session_id DESC LIMIT 1),
mark AS (SELECT arg_max(title, encode(title)) AS hi, arg_min(title, encode(title)) AS lo
         FROM sync_outcomes WHERE session_id = (SELECT session_id FROM cur)),
point AS (SELECT c.site, coalesce(c.namespace, 0) AS ns, c.descending,
                 CASE WHEN c.descending THEN m.lo ELSE m.hi END AS last_title
          FROM cur c, mark m)
SELECT DISTINCT p.site, p.title, p.revid, p.is_redirect
FROM source_pages p, point t
WHERE p.site = t.site AND p.namespace = t.ns
  AND (t.last_title IS NULL
       OR (t.descending AND encode(p.title) <= encode(t.last_title))
       OR (NOT t.descending AND encode(p.title) >= encode(t.last_title)))
