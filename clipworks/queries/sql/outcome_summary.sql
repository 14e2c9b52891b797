SELECT run_id, count(*) AS n_total, count(*) FILTER (ok) AS n_succeeded, n_total - n_succeeded AS n_failed,
       100 * n_succeeded / n_total AS success_pct
FROM (SELECT DISTINCT * FROM transcode_log)
GROUP BY run_id
