-- Each listed redirect with its one-hop target and fragment.
WITH pages AS (SELECT DISTINCT site, title, is_redirect FROM source_pages),
edges AS (
  SELECT site, from_title AS title, to_title, nullif(fragment, '') AS fragment
  FROM (SELECT *, row_number() OVER (PARTITION BY site, from_title
                                     ORDER BY to_title, fragment NULLS FIRST) AS rn
        FROM redirect_edges) WHERE rn = 1)
SELECT p.site, p.title, e.to_title, e.fragment
FROM pages p LEFT JOIN edges e ON p.site = e.site AND p.title = e.title
WHERE p.is_redirect
