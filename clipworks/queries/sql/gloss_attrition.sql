WITH listed AS (
    SELECT DISTINCT gloss, video_id,
           EXISTS (FROM transcode_log l WHERE l.video_id = m.video_id) AS tried,
           EXISTS (FROM transcode_log l WHERE l.video_id = m.video_id AND ok) AS kept
    FROM padded_manifest m
    WHERE video_id IS NOT NULL
)
SELECT gloss, count(*) AS n_videos, count(*) FILTER (kept) AS n_kept, count(*) FILTER (tried AND NOT kept) AS n_failed,
       count(*) FILTER (NOT tried) AS n_untried, n_kept / n_videos AS kept_share
FROM listed
GROUP BY gloss
