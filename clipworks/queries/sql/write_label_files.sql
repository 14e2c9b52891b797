WITH kept AS (
    SELECT row_no, split, video_id, first_value(gloss) OVER (PARTITION BY video_id, split ORDER BY row_no) AS gloss
    FROM padded_manifest
    WHERE split IN ('train', 'test') AND video_id IN (SELECT video_id FROM transcode_log WHERE ok)
)
SELECT split, row_number() OVER (PARTITION BY split ORDER BY row_no) AS line_no, video_id || '.mp4 ' || code AS line
FROM kept JOIN gloss_codes USING (gloss)
