-- Titles to refresh from the 7 days before 2024-03-31 00:00 UTC.
WITH feed AS (SELECT DISTINCT * FROM recent_changes
              WHERE change_type IN ('edit', 'new') AND title IS NOT NULL
                AND ts >= TIMESTAMPTZ '2024-03-24 00:00:00+00'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site, title
                                                       ORDER BY ts DESC, rcid DESC) AS rn
                          FROM feed) WHERE rn = 1),
kept AS (SELECT * FROM newest
         WHERE namespace = 0 AND NOT is_minor AND NOT is_anon AND NOT is_bot AND NOT is_redirect)
SELECT k.site, k.title, k.ts, k.revid
FROM kept k LEFT JOIN articles a ON a.site = k.site AND a.title = k.title
WHERE k.revid IS DISTINCT FROM a.revid
