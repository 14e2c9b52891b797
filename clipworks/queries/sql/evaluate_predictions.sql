WITH weighed AS (
    SELECT *, if(loss IS NULL, NULL, 1 / count(loss) OVER (PARTITION BY run_id, epoch, phase, seq_no // 8)) AS weight
    FROM scored_outputs
)
SELECT run_id, epoch, phase, count(loss) AS n, count(*) - n AS n_skipped, avg(correct::INT) AS accuracy,
       avg(loss) AS mean_loss, sum(loss * weight) / sum(weight) AS batch_loss
FROM weighed
GROUP BY run_id, epoch, phase
