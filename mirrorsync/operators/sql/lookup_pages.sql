-- Existence, redirect flag, revid and namespace of each requested title.
WITH req AS (
  SELECT DISTINCT site,
         regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title
  FROM title_requests),
pages AS (SELECT DISTINCT site, title, is_redirect, revid, namespace FROM source_pages)
SELECT r.site, r.title, p.title IS NOT NULL AS "exists", p.is_redirect, p.revid, p.namespace
FROM req r LEFT JOIN pages p ON p.site = r.site AND p.title = r.title
WHERE length(r.title) > 0
