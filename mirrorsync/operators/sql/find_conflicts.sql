-- Titles held in two or more distinct versions.
WITH v AS (SELECT DISTINCT site, title, version_id, revid FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1)
SELECT site, title, count(*) AS n_versions, count(DISTINCT revid) AS n_revids
FROM v GROUP BY site, title HAVING count(*) > 1
