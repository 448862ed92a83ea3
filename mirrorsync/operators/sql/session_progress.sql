-- One progress record per session.
WITH o AS (SELECT DISTINCT * FROM sync_outcomes),
done AS (SELECT session_id, max(processed_at) AS updated_at,
                arg_max(title, encode(title)) AS hi, arg_min(title, encode(title)) AS lo,
                count(*) AS n_done
         FROM o GROUP BY session_id),
cur AS (SELECT session_id FROM sync_sessions ORDER BY created_at DESC, session_id DESC LIMIT 1)
SELECT s.session_id, s.site, s.mode, s.namespace, s.descending, s.created_at, s.resumed_at,
       d.updated_at, CASE WHEN s.descending THEN d.lo ELSE d.hi END AS last_title,
       coalesce(d.n_done, 0) AS n_done, s.session_id IN (SELECT session_id FROM cur) AS is_current
FROM sync_sessions s LEFT JOIN done d ON d.session_id = s.session_id
