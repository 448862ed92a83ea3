-- Each distinct version marked keep (the winner) or discard.
WITH v AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn
  FROM article_versions) WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site, title
             ORDER BY revid DESC NULLS LAST, replica_rank, encode(version_id)) AS pos FROM v)
SELECT site, title, version_id, replica_rank, revid,
       CASE WHEN pos = 1 THEN 'keep' ELSE 'discard' END AS decision
FROM ranked
