WITH classes AS (
    SELECT action[1] AS class_id, count(*) AS n_videos, count(*) FILTER (subset = 'train') AS n_train,
           count(*) FILTER (subset = 'val') AS n_val, count(*) FILTER (subset = 'test') AS n_test,
           least(n_train, n_val, n_test) > 0 AS common
    FROM clip_index
    WHERE class_id IS NOT NULL
    GROUP BY class_id
)
SELECT *, if(common, row_number() OVER (PARTITION BY common ORDER BY class_id) - 1, NULL)::INT AS new_label
FROM classes
