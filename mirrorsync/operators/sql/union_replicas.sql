-- One row per distinct version, from its lowest-ranked replica.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site, title, version_id
                               ORDER BY replica_rank, revid DESC NULLS LAST, encode(html)) AS rn,
         count(*) OVER (PARTITION BY site, title, version_id) AS n_replicas
  FROM article_versions)
SELECT site, title, version_id, replica_rank, revid, html, n_replicas FROM ranked WHERE rn = 1
