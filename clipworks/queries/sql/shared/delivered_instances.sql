WITH documents AS (
    SELECT file_no, (CASE WHEN json_valid(body) THEN body END) -> '$[*]' AS entries
    FROM inbox_files
    WHERE kind = 'annotations'
), entries AS (
    SELECT file_no, unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS entry_pos
    FROM documents
), items AS (
    SELECT file_no, entry_pos, entry ->> 'gloss' AS gloss, unnest(entry -> '$.instances[*]') AS item,
           generate_subscripts(entry -> '$.instances[*]', 1) - 1 AS pos
    FROM entries
)
SELECT file_no, entry_pos::INT AS entry_pos, pos::INT AS pos, gloss, item ->> 'video_id' AS video_id,
       CASE WHEN regexp_full_match(item -> 'bbox', '\[[-0-9,]*\]') THEN try_cast(item -> 'bbox' AS INT[]) END AS bbox,
       item ->> 'split' AS split
FROM items
WHERE json_type(item) <> 'NULL'
