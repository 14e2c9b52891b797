WITH checked AS (
    SELECT run_id, epoch, phase, seq_no, label, logged_at,
           CASE WHEN label >= 0 AND label < len(logits)
                 AND len(list_filter(logits, lambda z: isfinite(z))) = len(logits)
                THEN logits::DOUBLE[] END AS zs
    FROM (SELECT DISTINCT * FROM logit_log)
), topped AS (
    SELECT *, list_max(zs) AS top FROM checked
)
SELECT run_id, epoch, phase, seq_no, label, logged_at, len(zs) AS n_logits,
       (list_position(zs, top) - 1)::INT AS predicted,
       predicted = label AS correct,
       ln(list_sum(list_transform(zs, lambda z: exp(z - top)))) + (top - zs[label + 1]) AS loss
FROM topped
