-- Each site's 20 most edited pages, ties by title.
WITH feed AS (SELECT DISTINCT * FROM recent_changes
              WHERE change_type IN ('edit', 'new') AND title IS NOT NULL),
counts AS (SELECT site, title, count(*) AS n_edits FROM feed GROUP BY site, title),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY n_edits DESC, encode(title))
                     AS rank FROM counts)
SELECT site, rank::INTEGER AS rank, title, n_edits FROM ranked WHERE rank <= 20
