-- Typed render table from usable landed render responses.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM render_log)
SELECT fetch_id, site, json_extract_string(j, '$.parse.title') AS title,
       json_extract(j, '$.parse.revid')::BIGINT AS revid,
       CASE WHEN json_type(j, '$.parse.pageid') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(j, '$.parse.pageid')::BIGINT END AS pageid,
       json_extract_string(j, '/parse/text/*') AS html
FROM r
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.parse') = 'OBJECT'
  AND json_type(j, '$.parse.title') = 'VARCHAR'
  AND json_type(j, '$.parse.revid') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '/parse/text/*') = 'VARCHAR'
