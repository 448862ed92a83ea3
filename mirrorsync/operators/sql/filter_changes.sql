-- Newest page changes that qualify for a refresh.
WITH feed AS (SELECT DISTINCT * FROM recent_changes
              WHERE change_type IN ('edit', 'new') AND title IS NOT NULL),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, title
                                                       ORDER BY ts DESC, rcid DESC) AS rn
                          FROM feed) WHERE rn = 1)
SELECT site, title, rcid, ts, revid FROM newest
WHERE namespace = 0 AND NOT is_minor AND NOT is_anon AND NOT is_bot AND NOT is_redirect
