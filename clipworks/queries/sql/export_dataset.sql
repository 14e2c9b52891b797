WITH kept AS (
    SELECT row_no, split, video_id, first_value(gloss) OVER (PARTITION BY video_id, split ORDER BY row_no) AS gloss
    FROM padded_manifest
    WHERE split IN ('train', 'test') AND video_id IN (SELECT video_id FROM videos)
)
SELECT row_no, split, video_id, 'data/videos/' || split || '/' || video_id || '.mp4' AS path, code,
       video_id || '.mp4 ' || code AS line,
       if(code IS NULL, NULL, count(code) OVER (PARTITION BY split ORDER BY row_no)) AS line_no
FROM kept LEFT JOIN gloss_codes USING (gloss)
