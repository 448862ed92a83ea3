-- Distinct outcome rows with their copy counts.
SELECT session_id, site, title, target, outcome, reason, stored_revid, source_revid,
       processed_at, count(*) AS n_copies
FROM sync_outcomes GROUP BY ALL
