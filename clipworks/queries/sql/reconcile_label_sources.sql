WITH annotated AS (
    SELECT lpad(video_id, greatest(5, length(video_id))::INT, '0') AS id, count(*) AS n,
           list_sort(list_distinct(list(code))) AS found_codes, list_sort(list_distinct(list(split))) AS found_splits
    FROM flat_instances LEFT JOIN gloss_codes USING (gloss)
    WHERE video_id IS NOT NULL
    GROUP BY id
)
SELECT coalesce(video_id, id) AS video_id, row_no IS NOT NULL AS indexed, action[1] AS class_id, subset,
       coalesce(n, 0) AS n_instances, coalesce(found_codes, []) AS codes, coalesce(found_splits, []) AS splits,
       CASE WHEN class_id IS NULL OR codes = [] THEN 'unknown'
            WHEN codes = [class_id] THEN 'agree' ELSE 'conflict' END AS label_state,
       CASE WHEN subset IS NULL OR splits = [] THEN 'unknown'
            WHEN splits = [subset] THEN 'agree' ELSE 'conflict' END AS split_state
FROM clip_index FULL JOIN annotated ON video_id = id
