SELECT video_id, attempt_id, finished_at, ok IS TRUE AS ok, error, count(*) OVER video AS n_attempts,
       count(*) FILTER (ok IS NOT TRUE) OVER video AS n_failed
FROM (SELECT DISTINCT * FROM transcode_log WHERE video_id IS NOT NULL)
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY finished_at DESC NULLS LAST, attempt_id DESC) = 1
