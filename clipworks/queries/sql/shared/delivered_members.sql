WITH documents AS (
    SELECT file_no, sent_at, CASE WHEN json_valid(body) THEN body END AS document
    FROM inbox_files
    WHERE kind = 'index'
), members AS (
    SELECT file_no, sent_at, unnest(json_keys(document)) AS video_id, unnest(document -> '$.*') AS entry,
           generate_subscripts(json_keys(document), 1) AS place
    FROM documents
    WHERE json_type(document) = 'OBJECT'
), once AS (
    SELECT file_no, sent_at, video_id, min(place) AS first_place, last(entry ORDER BY place) AS entry
    FROM members
    GROUP BY ALL
)
SELECT file_no, sent_at, video_id, (row_number() OVER (PARTITION BY file_no ORDER BY first_place) - 1)::INT AS pos,
       entry ->> 'subset' AS subset,
       CASE WHEN regexp_full_match(entry -> 'action', '\[[-0-9,]*\]') THEN try_cast(entry -> 'action' AS INT[]) END AS action
FROM once
