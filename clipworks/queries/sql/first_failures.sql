SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY attempt_id))::INT AS rank, attempt_id, video_id, error
FROM (SELECT DISTINCT * FROM transcode_log WHERE ok IS NOT TRUE)
QUALIFY rank <= 10
