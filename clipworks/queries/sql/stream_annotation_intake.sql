SELECT file_no, entry_pos, pos, lpad(video_id, greatest(5, length(video_id))::INT, '0') AS video_id, split, gloss,
       code AS gloss_encode
FROM delivered_instances LEFT JOIN gloss_codes USING (gloss)
