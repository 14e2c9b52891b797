WITH weighed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY run_id, epoch, phase, seq_no // 8) AS weight
    FROM scored_outputs
    WHERE loss IS NOT NULL AND phase IN ('train', 'val')
)
SELECT run_id, epoch,
       sum(loss * weight) FILTER (phase = 'train') / sum(weight) FILTER (phase = 'train') AS train_loss,
       avg(correct::INT) FILTER (phase = 'train') AS train_acc,
       sum(loss * weight) FILTER (phase = 'val') / sum(weight) FILTER (phase = 'val') AS val_loss,
       avg(correct::INT) FILTER (phase = 'val') AS val_acc
FROM weighed
GROUP BY run_id, epoch
