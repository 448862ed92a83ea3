-- Scheme, host and corpus name of each configured wiki address.
WITH a AS (
  SELECT wiki_id, name_override,
         regexp_replace(address, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS addr
  FROM wikis),
s AS (
  SELECT wiki_id, name_override,
         CASE WHEN strpos(addr, '://') > 0 THEN split_part(addr, '://', 1) ELSE 'https' END AS scheme,
         CASE WHEN strpos(addr, '://') > 0 THEN substr(addr, strpos(addr, '://') + 3) ELSE addr END AS rest
  FROM a)
SELECT wiki_id, scheme, split_part(rest, '/', 1) AS host,
       coalesce(name_override, replace(split_part(rest, '/', 1), '.', '-')) AS name
FROM s
