-- Stored articles whose titles appear in the title lists.
WITH req AS (
  SELECT DISTINCT site,
         regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title
  FROM title_requests)
SELECT a.site, a.title, a.revid, a.html, a.aliases
FROM articles a WHERE EXISTS (SELECT 1 FROM req r WHERE r.site = a.site AND r.title = a.title)
