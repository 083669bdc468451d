-- The nodes of the trees that each model scores with.
SELECT tree_nodes.*, model_id = (SELECT max(model_id) FROM risk_models) AS is_newest
FROM tree_nodes JOIN risk_models USING (model_id)
WHERE best_iteration IS NULL OR tree_no <= best_iteration
