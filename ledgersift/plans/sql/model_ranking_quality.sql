-- ROC AUC, average precision, log-loss and Brier score of each model.
SELECT
    model_id,
    count(*) AS accounts,
    count(*) FILTER (alert_flag = 1) AS positives,
    avg(normal_at_most - normal_tied / 2) FILTER (alert_flag = 1) / nullif(accounts - positives, 0) AS roc_auc,
    avg(precision_here) FILTER (alert_flag = 1) AS average_precision,
    avg(-ln(if(alert_flag = 1, clipped, 1 - clipped))) AS log_loss,
    avg((probability - alert_flag) ** 2) AS brier
FROM (
    SELECT
        *,
        least(greatest(probability, 1e-15), 1 - 1e-15) AS clipped,
        sum(1 - alert_flag) OVER (PARTITION BY model_id ORDER BY probability) AS normal_at_most,
        sum(1 - alert_flag) OVER (PARTITION BY model_id, probability) AS normal_tied,
        avg(alert_flag) OVER (PARTITION BY model_id ORDER BY probability DESC) AS precision_here
    FROM labelled_scores
)
GROUP BY model_id
