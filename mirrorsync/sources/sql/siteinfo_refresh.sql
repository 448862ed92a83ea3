-- One current site-info record per site: each section from its latest response.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM siteinfo_log),
u AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.query') = 'OBJECT'),
sec AS (SELECT site, fetched_at, fetch_id, unnest(json_keys(j, '$.query')) AS k, j FROM u),
latest AS (
  SELECT site, k, arg_max(json_extract(j, '/query/' || k)::VARCHAR, (fetched_at, fetch_id)) AS v
  FROM sec WHERE k <> 'userinfo' GROUP BY site, k),
maps AS (SELECT site, map_from_entries(list({'k': k, 'v': v})) AS sections FROM latest GROUP BY site),
sites AS (SELECT DISTINCT site FROM u),
m AS (SELECT s.site, coalesce(m.sections, MAP {}::MAP(VARCHAR, VARCHAR)) AS sections
      FROM sites s LEFT JOIN maps m ON m.site = s.site),
g AS (SELECT site, sections,
             CASE WHEN json_valid(sections['general'])
                   AND json_type(sections['general']::JSON, '$.server') = 'VARCHAR'
                  THEN json_extract_string(sections['general']::JSON, '$.server') END AS raw
      FROM m)
SELECT site,
       CASE WHEN raw IS NULL THEN ''
            WHEN starts_with(raw, '//') THEN 'http:' || raw
            WHEN strpos(raw, '://') = 0 THEN 'http://' || raw
            ELSE raw END AS server,
       sections
FROM g
