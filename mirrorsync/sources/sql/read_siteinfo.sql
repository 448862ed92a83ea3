-- Section maps of usable site-info responses, without the user section.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM siteinfo_log)
SELECT fetch_id, site, fetched_at,
       map_from_entries(list_transform(
         list_filter(json_keys(j, '$.query'), lambda k: k <> 'userinfo'),
         lambda k: {'k': k, 'v': json_extract(j, '/query/' || k)::VARCHAR})) AS sections
FROM r WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.query') = 'OBJECT'
