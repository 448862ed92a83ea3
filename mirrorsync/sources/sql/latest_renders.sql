-- One usable render per page revision: latest fetched_at, then highest fetch_id.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM render_log),
u AS (
  SELECT fetch_id, site, fetched_at, json_extract_string(j, '$.parse.title') AS title,
         json_extract(j, '$.parse.revid')::BIGINT AS revid,
         json_extract_string(j, '/parse/text/*') AS html
  FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.parse') = 'OBJECT'
    AND json_type(j, '$.parse.title') = 'VARCHAR'
    AND json_type(j, '$.parse.revid') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '/parse/text/*') = 'VARCHAR')
SELECT site, title, revid, fetch_id, html FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, revid
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u)
WHERE rn = 1
