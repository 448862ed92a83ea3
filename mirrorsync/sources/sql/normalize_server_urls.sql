-- Absolute server URL of each parseable site-info response.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM siteinfo_log),
s AS (SELECT fetch_id, site,
             CASE WHEN json_type(j, '$.query.general.server') = 'VARCHAR'
                  THEN json_extract_string(j, '$.query.general.server') END AS raw
      FROM r WHERE j IS NOT NULL)
SELECT fetch_id, site,
       CASE WHEN raw IS NULL THEN ''
            WHEN starts_with(raw, '//') THEN 'http:' || raw
            WHEN strpos(raw, '://') = 0 THEN 'http://' || raw
            ELSE raw END AS server
FROM s
