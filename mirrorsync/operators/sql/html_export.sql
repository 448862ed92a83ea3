-- Stored HTML with every href="/wiki/X" rewritten to href="X" (underscores as spaces).
WITH s AS (
  SELECT site, title, html,
         regexp_split_to_array(html, '(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"') AS pieces,
         regexp_extract_all(html, '(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"', 1) AS targets
  FROM articles)
SELECT site, title,
       CASE WHEN html IS NULL THEN NULL ELSE array_to_string(
         list_transform(generate_series(1, len(pieces)),
           lambda i: pieces[i] || coalesce('href="' || replace(targets[i], '_', ' ') || '"', '')),
         '') END AS html
FROM s
