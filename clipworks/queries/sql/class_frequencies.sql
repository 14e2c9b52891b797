SELECT action[1] AS class_id, count(*) AS n_videos
FROM clip_index
WHERE class_id IS NOT NULL
GROUP BY class_id
