WITH padded AS (
    SELECT * REPLACE (lpad(video_id, greatest(5, length(video_id))::INT, '0') AS video_id) FROM flat_instances
)
SELECT entry_no, pos, video_id, bbox, split, gloss, code AS gloss_encode
FROM padded ANTI JOIN excluded_ids USING (video_id) LEFT JOIN gloss_codes USING (gloss)
