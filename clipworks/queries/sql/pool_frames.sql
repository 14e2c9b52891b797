WITH cells AS (
    SELECT video_id, unnest(features)::DOUBLE AS value, generate_subscripts(features, 1) AS place
    FROM (SELECT DISTINCT * FROM frame_features)
    WHERE len(features) = 128 AND len(list_filter(features, lambda x: isfinite(x))) = 128
), means AS (
    SELECT video_id, place, count(*)::INT AS n_frames, avg(value) AS mean FROM cells GROUP BY ALL
)
SELECT video_id, n_frames, list(mean ORDER BY place) AS features
FROM means
GROUP BY ALL
