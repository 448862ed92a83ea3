-- Per site: listed article pages with a landed render of their current revision,
-- of other revisions only, or none.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM render_log),
keys AS (
  SELECT DISTINCT site, json_extract_string(j, '$.parse.title') AS title,
         json_extract(j, '$.parse.revid')::BIGINT AS rendered
  FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.parse') = 'OBJECT'
    AND json_type(j, '$.parse.title') = 'VARCHAR'
    AND json_type(j, '$.parse.revid') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '/parse/text/*') = 'VARCHAR'),
pages AS (SELECT DISTINCT site, title, revid FROM source_pages
          WHERE namespace = 0 AND NOT is_redirect),
per_page AS (
  SELECT p.site, p.title,
         coalesce(bool_or(k.rendered = p.revid), false) AS cur,
         count(k.rendered) > 0 AS anyr
  FROM pages p LEFT JOIN keys k ON k.site = p.site AND k.title = p.title
  GROUP BY p.site, p.title)
SELECT site, count(*) AS n_pages,
       count(*) FILTER (WHERE cur) AS n_current,
       count(*) FILTER (WHERE anyr AND NOT cur) AS n_other_revision,
       count(*) FILTER (WHERE NOT anyr) AS n_missing
FROM per_page GROUP BY site
