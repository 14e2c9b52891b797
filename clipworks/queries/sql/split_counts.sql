SELECT subset, count(*) AS n_videos, count(*) / sum(count(*)) OVER () AS share
FROM clip_index
GROUP BY subset
