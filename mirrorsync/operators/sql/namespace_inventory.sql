-- Listed pages, redirects and stored coverage per site and namespace.
WITH pages AS (SELECT DISTINCT site, title, namespace, is_redirect, revid FROM source_pages)
SELECT p.site, p.namespace, count(*) AS n_pages,
       count(*) FILTER (WHERE p.is_redirect) AS n_redirects,
       count(*) FILTER (WHERE NOT p.is_redirect AND a.title IS NOT NULL) AS n_stored,
       count(*) FILTER (WHERE NOT p.is_redirect AND a.title IS NOT NULL
                        AND a.revid = p.revid) AS n_current
FROM pages p LEFT JOIN articles a ON a.site = p.site AND a.title = p.title
GROUP BY p.site, p.namespace
