SELECT DISTINCT attempt_id, nullif(video_id, '') AS video_id, nullif(error, '') AS error
FROM transcode_log
WHERE ok IS NOT TRUE
