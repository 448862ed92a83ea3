-- Listed titles that collide when case is ignored.
WITH t AS (SELECT DISTINCT site, title FROM source_pages)
SELECT site, lower(title) AS folded, count(*) AS n_titles,
       list(title ORDER BY encode(title)) AS titles
FROM t GROUP BY site, lower(title) HAVING count(*) > 1
