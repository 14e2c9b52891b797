SELECT file_no, kind, (place - 1)::INT AS line_no, regexp_replace(raw, '\r$', '') AS line
FROM (
    SELECT file_no, kind, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
    FROM (SELECT file_no, kind, string_split(body, chr(10)) AS raws FROM inbox_files)
)
WHERE line <> ''
