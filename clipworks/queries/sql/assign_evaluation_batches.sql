WITH numbered AS (
    SELECT video_id, subset, row_number() OVER (PARTITION BY subset ORDER BY row_no) - 1 AS position
    FROM clip_index
    WHERE subset IN ('val', 'test')
)
SELECT *, position // 8 AS batch, (count(*) OVER (PARTITION BY subset, position // 8))::INT AS batch_size
FROM numbered
