-- Each model's best-F1 threshold and the metrics there.
SELECT
    model_id, threshold_pct / 100 AS best_threshold, threshold AS stored_threshold, f1, precision, recall,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy, tn, fp, fn, tp
FROM threshold_sweep
JOIN (
    SELECT model_id, if(max(f1) = 0, 50, first(threshold_pct ORDER BY f1 DESC, threshold_pct)) AS threshold_pct
    FROM threshold_sweep
    GROUP BY model_id
) USING (model_id, threshold_pct)
JOIN model_thresholds USING (model_id)
