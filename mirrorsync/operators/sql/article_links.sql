-- Wiki link edges of every stored article, with occurrence counts.
WITH raw AS (
  SELECT site, title,
         unnest(regexp_extract_all(html, '(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"', 1)) AS x
  FROM articles WHERE html IS NOT NULL)
SELECT site, title, replace(regexp_replace(x, '#.*$', ''), '_', ' ') AS target, count(*) AS n
FROM raw GROUP BY ALL
