-- Alerts captured in each tenth of each model's ranking.
WITH placed AS (
    SELECT *, ceil(
        10 * row_number() OVER (PARTITION BY model_id ORDER BY probability DESC, acct_id)
        / count(*) OVER (PARTITION BY model_id)
    )::INT AS decile
    FROM labelled_scores
),
tenths AS (
    SELECT model_id, decile, count(*) AS accounts, count(*) FILTER (alert_flag = 1) AS positives,
        min(probability) AS min_probability, avg(probability) AS avg_probability, avg(alert_flag) AS alert_rate
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    alert_rate / nullif(sum(positives) OVER model / sum(accounts) OVER model, 0) AS lift,
    sum(positives) OVER (model ORDER BY decile) / nullif(sum(positives) OVER model, 0) AS cumulative_recall
FROM tenths
WINDOW model AS (PARTITION BY model_id)
