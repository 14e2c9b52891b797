WITH raw AS (
    SELECT action[1]::BIGINT AS label, bool_or(subset = 'train') AS in_train, bool_or(subset = 'val') AS in_val,
           bool_or(subset = 'test') AS in_test
    FROM clip_index
    WHERE label IS NOT NULL AND subset IN ('train', 'val', 'test')
    GROUP BY label
), staged AS (
    SELECT 'raw' AS stage, * FROM raw
    UNION ALL
    SELECT 'aligned', row_number() OVER (ORDER BY label) - 1, in_train, in_val, in_test
    FROM raw
    WHERE in_train AND in_val AND in_test
), measured AS (
    SELECT stage, [min(label) FILTER (in_train), max(label) FILTER (in_train) + 1 - count(*) FILTER (in_train),
                   count(*) FILTER (in_train <> in_val), count(*) FILTER (in_train <> in_test)] AS figures
    FROM (VALUES ('raw'), ('aligned')) stages(stage) LEFT JOIN staged USING (stage)
    GROUP BY stage
)
SELECT *, observed IS NOT DISTINCT FROM 0 AS passed
FROM (
    SELECT stage, unnest(['starts_at_zero', 'ends_at_count', 'same_as_val', 'same_as_test']) AS check_name,
           unnest(figures) AS observed
    FROM measured
)
