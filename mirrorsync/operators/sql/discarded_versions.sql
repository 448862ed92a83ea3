-- Versions a reconciliation drops, each with the winner of its title.
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site, title
             ORDER BY revid DESC NULLS LAST, replica_rank, encode(version_id)) AS pos FROM v),
winner AS (SELECT site, title, version_id, revid FROM ranked WHERE pos = 1)
SELECT r.site, r.title, r.version_id, r.replica_rank, r.revid,
       w.version_id AS winner_version_id, w.revid AS winner_revid
FROM ranked r JOIN winner w ON r.site = w.site AND r.title = w.title
WHERE r.pos > 1
