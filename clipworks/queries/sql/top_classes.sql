SELECT (row_number() OVER (ORDER BY count(*) DESC, action[1]))::INT AS rank, action[1] AS class_id, count(*) AS n_videos
FROM clip_index
WHERE action[1] IS NOT NULL
GROUP BY action[1]
QUALIFY rank <= 20
