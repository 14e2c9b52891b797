SELECT entry_no, pos, video_id, subset, action[1] AS class_id, action[2] AS start_frame, action[3] AS end_frame, bbox,
       'clips/' || subset || '/' || video_id || '.pt' AS tensor_path
FROM clip_index JOIN flat_instances USING (video_id)
WHERE bbox IS NOT NULL
