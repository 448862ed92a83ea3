-- Titles awaiting refresh once the whole feed is read.
WITH feed AS (SELECT DISTINCT * FROM recent_changes
              WHERE change_type IN ('edit', 'new') AND title IS NOT NULL),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, title
                                                       ORDER BY ts DESC, rcid DESC) AS rn
                          FROM feed) WHERE rn = 1)
SELECT n.site, n.title, n.rcid, n.ts
FROM newest n LEFT JOIN articles a ON a.site = n.site AND a.title = n.title
WHERE n.namespace = 0 AND NOT n.is_minor AND NOT n.is_anon AND NOT n.is_bot
  AND NOT n.is_redirect AND n.revid IS DISTINCT FROM a.revid
