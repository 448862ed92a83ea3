-- Per session over distinct outcome rows: count, time span, pace and error share.
WITH o AS (SELECT DISTINCT * FROM sync_outcomes),
s AS (SELECT session_id, min(site) AS site, count(*) AS n_processed,
             count(*) FILTER (WHERE outcome = 'error') AS errors,
             min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at,
             epoch_us(max(processed_at)) - epoch_us(min(processed_at)) AS span
      FROM o GROUP BY session_id)
SELECT session_id, site, n_processed, first_processed_at, last_processed_at,
       floor(span / 1000000)::BIGINT AS span_seconds,
       CASE WHEN span > 0 THEN n_processed::DOUBLE * 60000000.0::DOUBLE / span::DOUBLE END
         AS pages_per_minute,
       errors::DOUBLE / n_processed::DOUBLE AS error_share
FROM s
