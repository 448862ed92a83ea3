-- Size, content bytes and alias counts of each site's stored corpus.
WITH al AS (
  SELECT site, title, count(*) AS n FROM (
    SELECT DISTINCT a.site, a.title, u.x.title AS t, nullif(u.x.fragment, '') AS f
    FROM articles a, unnest(coalesce(a.aliases, [])) AS u(x)
    WHERE u.x IS NOT NULL AND u.x.title IS NOT NULL) GROUP BY site, title)
SELECT a.site, count(*) AS n_articles, count(*) FILTER (WHERE a.html IS NULL) AS n_without_html,
       coalesce(sum(octet_length(encode(a.html))), 0)::BIGINT AS html_bytes,
       coalesce(sum(al.n), 0)::BIGINT AS n_aliases, max(a.revid) AS max_revid
FROM articles a LEFT JOIN al ON al.site = a.site AND al.title = a.title
GROUP BY a.site
