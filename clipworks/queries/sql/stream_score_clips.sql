WITH cells AS (
    SELECT video_id, unnest(features)::DOUBLE AS value, generate_subscripts(features, 1) AS place
    FROM (SELECT DISTINCT * FROM frame_features)
    WHERE t BETWEEN 0 AND 31 AND len(features) = 128 AND len(list_filter(features, lambda x: isfinite(x))) = 128
), means AS (
    SELECT video_id, n_frames, list(mean ORDER BY place) AS mean
    FROM (SELECT video_id, place, count(*)::INT AS n_frames, avg(value) AS mean FROM cells GROUP BY ALL)
    GROUP BY ALL
), classes AS (
    SELECT class_id, weights[class_id * 128 + 1:class_id * 128 + 128] AS w,
           (SELECT weights FROM model_weights WHERE name = 'pool.out.b')[class_id + 1] AS b
    FROM (SELECT weights, unnest(range(100)) AS class_id FROM model_weights WHERE name = 'pool.out.w')
), logits AS (
    SELECT video_id, class_id, list_dot_product(mean, w) + b AS z, max(z) OVER (PARTITION BY video_id) AS top
    FROM (SELECT *, unnest(range(100)) AS class_id FROM means WHERE n_frames = 32) JOIN classes USING (class_id)
), predictions AS (
    SELECT video_id, (min(class_id) FILTER (z = top))::INT AS predicted, 1 / sum(exp(z - top)) AS confidence
    FROM logits
    GROUP BY video_id
)
SELECT video_id, n_frames, n_frames = 32 AS complete, predicted, confidence
FROM means LEFT JOIN predictions USING (video_id)
