-- Change ids delivered more than once, and whether all copies agree.
SELECT rcid, min(site) AS site, count(*) AS n_copies,
       count(DISTINCT (site, ts, title, namespace, revid, old_revid, change_type, is_minor,
                       is_anon, is_bot, is_redirect, comment)) = 1 AS identical
FROM recent_changes GROUP BY rcid HAVING count(*) > 1
