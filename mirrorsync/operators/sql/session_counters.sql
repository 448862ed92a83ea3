-- The six outcome counts per session over distinct outcome rows.
WITH o AS (SELECT DISTINCT * FROM sync_outcomes)
SELECT session_id, min(site) AS site,
       count(*) FILTER (WHERE outcome = 'new') AS n_new,
       count(*) FILTER (WHERE outcome = 'updated') AS n_updated,
       count(*) FILTER (WHERE outcome = 'up_to_date') AS n_up_to_date,
       count(*) FILTER (WHERE outcome = 'not_found') AS n_not_found,
       count(*) FILTER (WHERE outcome = 'failed_redirect') AS n_failed_redirect,
       count(*) FILTER (WHERE outcome = 'error') AS n_error
FROM o GROUP BY session_id
