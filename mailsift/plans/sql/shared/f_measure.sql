coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
