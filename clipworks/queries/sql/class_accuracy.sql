WITH final AS (
    SELECT * FROM scored_outputs
    WHERE loss IS NOT NULL
    QUALIFY epoch = max(epoch) FILTER (phase = 'val') OVER (PARTITION BY run_id)
), mistakes AS (
    SELECT run_id, label, predicted AS confused_with
    FROM final
    WHERE phase = 'val' AND NOT correct
    GROUP BY run_id, label, predicted
    QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY count(*) DESC, predicted) = 1
)
SELECT run_id, label, count(*) FILTER (phase = 'train') AS n_train, count(*) FILTER (phase = 'val') AS n_val,
       avg(correct::INT) FILTER (phase = 'val') AS val_acc, confused_with
FROM final LEFT JOIN mistakes USING (run_id, label)
GROUP BY run_id, label, confused_with
HAVING n_val > 0
