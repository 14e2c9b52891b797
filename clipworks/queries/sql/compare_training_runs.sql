WITH passes AS (
    SELECT run_id, epoch, phase, avg(correct::INT) AS accuracy, avg(loss) AS loss, avg(ln(n_logits)) AS chance
    FROM scored_outputs
    WHERE loss IS NOT NULL
    GROUP BY run_id, epoch, phase
)
SELECT v.run_id, first(v.epoch ORDER BY v.accuracy DESC, v.epoch) AS best_epoch, max(v.accuracy) AS best_val_acc,
       max(v.epoch) AS last_epoch, last(v.loss ORDER BY v.epoch) AS last_val_loss,
       last(v.chance ORDER BY v.epoch) AS chance_loss, last(t.accuracy - v.accuracy ORDER BY v.epoch) AS accuracy_gap
FROM passes v LEFT JOIN passes t ON t.run_id = v.run_id AND t.epoch = v.epoch AND t.phase = 'train'
WHERE v.phase = 'val'
GROUP BY v.run_id
