SELECT run_id, phase, to_timestamp(floor(epoch(logged_at) / 600) * 600) AS window_start, count(loss) AS n,
       count(*) - n AS n_broken, avg(correct::INT) AS accuracy, avg(loss) AS mean_loss
FROM scored_outputs
GROUP BY run_id, phase, window_start
