-- Distinct changes at or after 2024-03-01 12:00:00 UTC.
SELECT DISTINCT rcid, site, ts, title, revid, change_type FROM recent_changes
WHERE ts >= TIMESTAMPTZ '2024-03-01 12:00:00+00'
