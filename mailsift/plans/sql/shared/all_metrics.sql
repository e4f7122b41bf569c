tp + fp + fn + tn AS n, tp + fn AS actual_pos, tn + fp AS actual_neg, tp + fp AS predicted_pos,
tn + fn AS predicted_neg, tp + tn AS correct, fp + fn AS errors,
coalesce(tp / nullif(actual_pos, 0), 0) AS recall, coalesce(tp / nullif(predicted_pos, 0), 0) AS "precision",
coalesce(tp / nullif(n, 0), 0) AS tp_share, coalesce(tn / nullif(n, 0), 0) AS tn_share,
coalesce(errors / nullif(n, 0), 0) AS error_rate, coalesce(correct / nullif(n, 0), 0) AS accuracy,
{f_measure} AS f1, if(tp > 0, 1 / (1 / "precision" + 1 / recall), 0) AS half_f1,
if(tp > 0, 2 * "precision" * recall / ("precision" + recall), 0) AS f1_from_pr
