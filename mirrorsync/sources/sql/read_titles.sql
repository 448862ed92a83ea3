-- Non-blank title list lines, stripped of edge white space.
WITH t AS (
  SELECT request_id, site, list_name, line_no,
         regexp_replace(line, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title
  FROM title_requests)
SELECT * FROM t WHERE length(title) > 0
