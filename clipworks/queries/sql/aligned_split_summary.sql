WITH pairs AS (
    SELECT video_id, subset, action[1] AS class_id
    FROM clip_index JOIN flat_instances USING (video_id)
    WHERE bbox IS NOT NULL AND class_id IS NOT NULL AND subset IN ('train', 'val', 'test')
      AND video_id IN (SELECT video_id FROM transcode_log WHERE ok)
), mapping AS (
    SELECT class_id, (row_number() OVER (ORDER BY class_id) - 1)::INT AS label
    FROM pairs
    GROUP BY class_id
    HAVING count(DISTINCT subset) = 3
)
SELECT subset, count(DISTINCT video_id) AS n_videos, count(video_id) AS n_rows, count(DISTINCT label) AS n_classes,
       min(label) AS min_label, max(label) AS max_label
FROM (VALUES ('train'), ('val'), ('test')) subsets(subset) LEFT JOIN (pairs JOIN mapping USING (class_id)) USING (subset)
GROUP BY subset
