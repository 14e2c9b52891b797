WITH pairs AS (
    SELECT entry_no, pos, video_id, subset, action[1] AS old_class
    FROM clip_index JOIN flat_instances USING (video_id)
    WHERE bbox IS NOT NULL AND old_class IS NOT NULL AND subset IN ('train', 'val', 'test')
), mapping AS (
    SELECT old_class, (row_number() OVER (ORDER BY old_class) - 1)::INT AS class_id
    FROM pairs
    GROUP BY old_class
    HAVING count(DISTINCT subset) = 3
)
SELECT * FROM pairs JOIN mapping USING (old_class)
