-- Listed article pages compared with the stored revision.
WITH pages AS (
  SELECT DISTINCT site, title, revid, touched FROM source_pages
  WHERE namespace = 0 AND NOT is_redirect)
SELECT p.site, p.title, a.revid AS stored_revid, p.revid AS source_revid, p.touched,
       CASE WHEN a.title IS NULL THEN 'new'
            WHEN a.revid = p.revid THEN 'current' ELSE 'stale' END AS state
FROM pages p LEFT JOIN articles a ON a.site = p.site AND a.title = p.title
