-- Typed article versions from the JSON-lines dump; design documents skipped.
WITH d AS (SELECT site, line, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM doc_dump),
docs AS (SELECT * FROM d
         WHERE json_type(j) = 'OBJECT' AND json_type(j, '$._id') = 'VARCHAR'
           AND NOT starts_with(json_extract_string(j, '$._id'), '_design/')),
items AS (
  SELECT site, line, unnest(json_extract(j, '$.aliases[*]')) AS a
  FROM docs WHERE json_type(j, '$.aliases') = 'ARRAY'),
decoded AS (
  SELECT DISTINCT site, line,
         CASE WHEN json_type(a) = 'VARCHAR' THEN json_extract_string(a, '$')
              ELSE json_extract_string(a, '$[0]') END AS title,
         CASE WHEN json_type(a) = 'VARCHAR' THEN NULL
              ELSE nullif(json_extract_string(a, '$[1]'), '') END AS fragment
  FROM items
  WHERE json_type(a) = 'VARCHAR' OR (json_type(a) = 'ARRAY' AND json_array_length(a) = 2)),
lists AS (
  SELECT site, line, list({'title': title, 'fragment': fragment}
                          ORDER BY encode(title), encode(fragment) NULLS FIRST) AS aliases
  FROM decoded WHERE title IS NOT NULL GROUP BY site, line)
SELECT d.site, json_extract_string(d.j, '$._id') AS title,
       json_extract_string(d.j, '$._rev') AS version_id,
       TRY_CAST(json_extract_string(d.j, '$.parse.revid') AS BIGINT) AS revid,
       json_extract_string(d.j, '/parse/text/*') AS html,
       coalesce(l.aliases, []::STRUCT(title VARCHAR, fragment VARCHAR)[]) AS aliases
FROM docs d LEFT JOIN lists l ON l.site = d.site AND l.line = d.line
