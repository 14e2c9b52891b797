SELECT run_id, epoch, phase, seq_no, predicted, correct, exp(-loss) AS label_probability, loss,
       if(loss > -ln(1e-15), -ln(1e-15), loss) AS floored_loss
FROM scored_outputs
