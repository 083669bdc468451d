-- The loss of each model after each of its trees, with early stopping applied.
WITH inputs AS (SELECT 0 AS part, * FROM feature_numbers),
nodes AS (SELECT * FROM tree_nodes),
margins AS (
    SELECT model_id, tree_no, alert_flag,
        sum(coalesce(node_value, 0)) OVER (PARTITION BY model_id, acct_id ORDER BY tree_no) AS margin
    FROM (SELECT * FROM label_accounts, (SELECT DISTINCT model_id, tree_no FROM nodes))
    LEFT JOIN (SELECT * FROM {walks_by_part} WHERE feature IS NULL) USING (model_id, tree_no, acct_id)
),
losses AS (
    SELECT model_id, tree_no, favg(ln(1 + exp(if(alert_flag = 1, -margin, margin)))) AS log_loss,
        row_number() OVER (PARTITION BY model_id ORDER BY tree_no) AS place
    FROM margins
    GROUP BY model_id, tree_no
),
tracked AS (
    SELECT *, arg_min(place, (round(log_loss, 13), place)) OVER (PARTITION BY model_id ORDER BY place) AS best_place
    FROM losses
),
stopped AS (
    SELECT
        *,
        coalesce(place <= min(place) FILTER (place - best_place = 100) OVER (PARTITION BY model_id), true) AS is_reached
    FROM tracked
)
SELECT model_id, tree_no, log_loss, is_reached,
    place = max(best_place) FILTER (is_reached) OVER (PARTITION BY model_id) AS is_best
FROM stopped
