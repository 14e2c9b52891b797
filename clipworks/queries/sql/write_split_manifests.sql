SELECT row_no, video_id, nullif(bbox, '') AS bbox, split, nullif(gloss, '') AS gloss, nullif(url, '') AS url
FROM padded_manifest
WHERE split IN ('train', 'val', 'test')
