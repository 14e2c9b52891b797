SELECT entry_no, (place - 1)::INT AS pos, instance.video_id, instance.bbox, instance.split, gloss
FROM (
    SELECT entry_no, gloss, unnest(instances) AS instance, generate_subscripts(instances, 1) AS place
    FROM annotations
)
WHERE instance IS NOT NULL
