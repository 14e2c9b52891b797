WITH expected AS (
    SELECT 'clips/' || subset || '/' || video_id || '.pt' AS path, video_id, subset
    FROM clip_index
    WHERE subset IS NOT NULL
)
SELECT *, if(path IN (SELECT path FROM stored_clips), 'present', 'missing') AS state FROM expected
UNION ALL
SELECT path, NULL, NULL, 'stale' FROM stored_clips ANTI JOIN expected USING (path)
