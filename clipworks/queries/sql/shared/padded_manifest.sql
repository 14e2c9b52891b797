SELECT * REPLACE (lpad(video_id, greatest(5, length(video_id))::INT, '0') AS video_id)
FROM manifest_rows
