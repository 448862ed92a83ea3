-- The corpus without requested titles that are missing at the source.
WITH req AS (
  SELECT DISTINCT site,
         regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title
  FROM title_requests),
doomed AS (
  SELECT r.site, r.title FROM req r
  WHERE NOT EXISTS (SELECT 1 FROM source_pages p WHERE p.site = r.site AND p.title = r.title))
SELECT a.site, a.title, a.revid FROM articles a
WHERE NOT EXISTS (SELECT 1 FROM doomed d WHERE d.site = a.site AND d.title = a.title)
