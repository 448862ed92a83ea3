-- Changes that arrived after an earlier-arrived change of the same site with a later ts.
WITH feed AS (SELECT DISTINCT rcid, site, ts FROM recent_changes),
seen AS (SELECT rcid, site, ts,
                max(ts) OVER (PARTITION BY site ORDER BY rcid
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
         FROM feed)
SELECT rcid, site, ts,
       floor((epoch_us(prior) - epoch_us(ts)) / 1000000.0)::BIGINT AS lag_seconds
FROM seen WHERE prior > ts
