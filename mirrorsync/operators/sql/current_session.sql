-- The latest-created session across all sites.
SELECT session_id, site, created_at FROM sync_sessions
ORDER BY created_at DESC, session_id DESC LIMIT 1
