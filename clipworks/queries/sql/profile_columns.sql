SELECT unnest(['row_no', 'video_id', 'bbox', 'split', 'gloss', 'url']) AS column_name,
       unnest([0, 1, 2, 3, 4, 5]) AS position,
       unnest(['bigint', 'string', 'string', 'string', 'string', 'string']) AS data_type,
       n_rows,
       unnest(filled) AS n_non_null
FROM (
    SELECT count(*) AS n_rows, [count(row_no), count(video_id), count(bbox), count(split), count(gloss), count(url)] AS filled
    FROM manifest_rows
)
