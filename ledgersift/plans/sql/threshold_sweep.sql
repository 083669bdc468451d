-- Confusion counts and rates at each candidate threshold.
SELECT
    model_id,
    pct::INT AS threshold_pct,
    count(*) FILTER (probability >= pct / 100 AND alert_flag = 1) AS tp,
    count(*) FILTER (probability >= pct / 100 AND alert_flag = 0) AS fp,
    count(*) FILTER (probability < pct / 100 AND alert_flag = 1) AS fn,
    count(*) FILTER (probability < pct / 100 AND alert_flag = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM labelled_scores, range(10, 91, 5) AS candidates(pct)
GROUP BY model_id, pct
