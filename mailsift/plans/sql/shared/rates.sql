coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
{f_measure} AS f1, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy
