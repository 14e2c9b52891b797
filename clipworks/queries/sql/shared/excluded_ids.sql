SELECT file_no, sent_at, lpad(id, greatest(5, length(id))::INT, '0') AS video_id
FROM (
    SELECT file_no, sent_at, trim(unnest(string_split(body, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS id
    FROM inbox_files
    WHERE kind = 'missing'
)
WHERE id <> ''
