WITH winners AS (
    SELECT * FROM delivered_members
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY sent_at DESC, file_no DESC) = 1
)
SELECT video_id,
       if(w.file_no IS NULL, c.subset, w.subset) AS subset,
       if(w.file_no IS NULL, c.action, w.action) AS action,
       w.file_no,
       CASE WHEN c.row_no IS NULL THEN 'inserted'
            WHEN w.file_no IS NULL THEN 'unchanged'
            WHEN w.subset IS DISTINCT FROM c.subset OR w.action IS DISTINCT FROM c.action THEN 'updated'
            ELSE 'unchanged' END AS change
FROM clip_index c FULL JOIN winners w USING (video_id)
