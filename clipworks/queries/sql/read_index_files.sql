SELECT file_no, video_id, pos, subset, action, action[1] AS class_id, action[2] AS start_frame, action[3] AS end_frame
FROM delivered_members
