-- Dump lines that are not a JSON object with a string _id.
WITH d AS (SELECT site, line, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM doc_dump)
SELECT site, line, 'malformed' AS reason FROM d
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$._id') = 'VARCHAR', false)
