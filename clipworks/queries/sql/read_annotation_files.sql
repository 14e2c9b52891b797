SELECT file_no, entry_pos, pos, gloss, video_id, bbox, split
FROM delivered_instances
