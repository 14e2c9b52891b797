WITH sizes AS (
    SELECT count(*) AS size, min(count(*)) OVER () AS a, max(count(*)) OVER () AS b
    FROM clip_index
    WHERE action[1] IS NOT NULL
    GROUP BY action[1]
), bins AS (
    SELECT unnest(range(15))::INT AS bin, if(a = b, a - 0.5, a)::DOUBLE AS start, greatest(b - a, 1) AS span
    FROM (SELECT DISTINCT a, b FROM sizes)
)
SELECT bin, start + bin * span / 15 AS lo, start + (bin + 1) * span / 15 AS hi, count(size) AS n_classes
FROM bins LEFT JOIN sizes ON bin = if(a = b, 7, least(14, (size - a) * 15 // (b - a)))
GROUP BY ALL
