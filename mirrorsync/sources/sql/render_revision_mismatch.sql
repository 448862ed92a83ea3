-- Usable renders whose revid is not the listed revid of their page.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM render_log),
u AS (
  SELECT fetch_id, site, json_extract_string(j, '$.parse.title') AS title,
         json_extract(j, '$.parse.revid')::BIGINT AS render_revid
  FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.parse') = 'OBJECT'
    AND json_type(j, '$.parse.title') = 'VARCHAR'
    AND json_type(j, '$.parse.revid') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '/parse/text/*') = 'VARCHAR'),
pages AS (SELECT DISTINCT site, title, revid FROM source_pages)
SELECT u.fetch_id, u.site, u.title, u.render_revid, p.revid AS listed_revid
FROM u LEFT JOIN pages p ON p.site = u.site AND p.title = u.title
WHERE p.revid IS NULL OR p.revid <> u.render_revid
