WITH sizes AS (
    SELECT count(*) AS size FROM clip_index WHERE action[1] IS NOT NULL GROUP BY action[1]
), spread AS (
    SELECT list(size) AS sizes, min(size) AS a, max(size) AS b, stddev_samp(size) * pow(count(*), -0.2) AS h
    FROM sizes
    HAVING a < b
), curve AS (
    SELECT point, a + point * (b - a) / 199 AS x, sizes, h
    FROM (SELECT *, unnest(range(200))::INT AS point FROM spread)
)
SELECT point, x, if(mean < 1e-30, 0, mean) AS density
FROM (
    SELECT *, list_avg(list_transform(sizes, lambda s: exp(-pow((x - s) / h, 2) / 2) / (h * sqrt(2 * pi())))) AS mean
    FROM curve
)
