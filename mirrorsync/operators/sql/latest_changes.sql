-- Each page's newest edit or creation: latest ts, then highest rcid.
WITH feed AS (SELECT DISTINCT * FROM recent_changes
              WHERE change_type IN ('edit', 'new') AND title IS NOT NULL)
SELECT site, title, rcid, ts, revid, change_type, is_minor
FROM (SELECT *, row_number() OVER (PARTITION BY site, title ORDER BY ts DESC, rcid DESC) AS rn
      FROM feed) WHERE rn = 1
