WITH included AS (
    SELECT * FROM padded_manifest ANTI JOIN excluded_ids USING (video_id)
), processed AS (
    SELECT * FROM included WHERE video_id IN (SELECT video_id FROM transcode_log WHERE ok)
), exported AS (
    SELECT * FROM processed WHERE split IN ('train', 'test')
)
SELECT *, n_before - n_after AS n_removed
FROM (VALUES
    (1, 'exclusion', (SELECT count(*) FROM manifest_rows), (SELECT count(*) FROM included)),
    (2, 'processing', (SELECT count(*) FROM included), (SELECT count(*) FROM processed)),
    (3, 'export', (SELECT count(*) FROM processed), (SELECT count(*) FROM exported))
) stages(stage_no, stage, n_before, n_after)
