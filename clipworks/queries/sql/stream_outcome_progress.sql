SELECT to_timestamp(floor(epoch(finished_at) / 3600) * 3600) AS hour_start, count(*) AS n_total,
       count(*) FILTER (ok) AS n_succeeded, n_total - n_succeeded AS n_failed, 100 * n_succeeded / n_total AS success_pct
FROM (SELECT DISTINCT * FROM transcode_log WHERE finished_at IS NOT NULL)
GROUP BY hour_start
