SELECT row_no, video_id, bbox, split, gloss
FROM padded_manifest
WHERE video_id IN (SELECT video_id FROM transcode_log WHERE ok)
