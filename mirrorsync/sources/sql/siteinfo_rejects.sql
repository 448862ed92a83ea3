-- Site-info responses that cannot be applied: not a JSON object, or no query object.
WITH r AS (SELECT *, CASE WHEN json_valid(response) THEN response::JSON END AS j FROM siteinfo_log)
SELECT fetch_id, site, fetched_at,
       CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN 'no_query' ELSE 'malformed' END
         AS reason
FROM r
WHERE NOT (coalesce(json_type(j) = 'OBJECT', false)
           AND coalesce(json_type(j, '$.query') = 'OBJECT', false))
