WITH entries AS (
    SELECT action[1] AS class_id, subset,
           lpad(video_id, greatest(5, length(video_id))::INT, '0') IN (SELECT video_id FROM excluded_ids) AS removed
    FROM clip_index
    WHERE class_id IS NOT NULL AND subset IN ('train', 'val', 'test')
), earlier AS (
    SELECT class_id, (row_number() OVER (ORDER BY class_id) - 1)::INT AS label_before, count(*) FILTER (removed) AS n_removed
    FROM entries
    GROUP BY class_id
    HAVING count(DISTINCT subset) = 3
), later AS (
    SELECT class_id, (row_number() OVER (ORDER BY class_id) - 1)::INT AS label_after
    FROM entries
    WHERE NOT removed
    GROUP BY class_id
    HAVING count(DISTINCT subset) = 3
)
SELECT class_id, label_before, label_after, n_removed,
       CASE WHEN label_after IS NULL THEN 'dropped' WHEN label_after = label_before THEN 'same' ELSE 'moved' END AS change
FROM earlier LEFT JOIN later USING (class_id)
