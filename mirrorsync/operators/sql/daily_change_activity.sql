-- Daily change activity per site and change type.
WITH feed AS (SELECT DISTINCT * FROM recent_changes)
SELECT site, CAST(ts AS DATE) AS day, change_type, count(*) AS n_changes,
       count(DISTINCT title) AS n_titles, count(*) FILTER (WHERE is_minor) AS n_minor,
       count(*) FILTER (WHERE is_bot) AS n_bot, count(*) FILTER (WHERE is_anon) AS n_anon
FROM feed GROUP BY site, CAST(ts AS DATE), change_type
