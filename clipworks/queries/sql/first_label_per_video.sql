SELECT row_no, video_id, split, gloss,
       first_value(gloss) OVER (PARTITION BY video_id, split ORDER BY row_no) AS first_gloss,
       first_gloss IS DISTINCT FROM gloss AS overridden
FROM padded_manifest
WHERE video_id IS NOT NULL
