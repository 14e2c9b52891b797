WITH cleaned AS (
    SELECT video_id, subset, action, action[1] AS old_class, bbox, 'clips/' || subset || '/' || video_id || '.pt' AS tensor_path
    FROM clip_index JOIN flat_instances USING (video_id)
    WHERE bbox IS NOT NULL AND old_class IS NOT NULL AND subset IN ('train', 'val', 'test')
      AND tensor_path IN (SELECT path FROM stored_clips)
), mapping AS (
    SELECT old_class, (row_number() OVER (ORDER BY old_class) - 1)::INT AS class_id
    FROM cleaned
    GROUP BY old_class
    HAVING count(DISTINCT subset) = 3
)
SELECT video_id, subset, action, class_id, action[2] AS start_frame, action[3] AS end_frame, bbox, tensor_path
FROM cleaned JOIN mapping USING (old_class)
