-- Lookup from alias title and fragment to the articles holding it.
SELECT DISTINCT a.site, u.x.title AS alias, nullif(u.x.fragment, '') AS fragment, a.title
FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL
