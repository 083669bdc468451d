-- Every node that each account visits in each tree. The including file supplies inputs and nodes.
WITH RECURSIVE walk AS (
    SELECT part, acct_id, model_id, tree_no, node_no, feature, split_value, node_value,
        NULL::VARCHAR AS parent_feature, NULL::DOUBLE AS credit
    FROM (SELECT DISTINCT part, acct_id FROM inputs), nodes
    WHERE node_no = 1
    UNION ALL
    SELECT step.part, step.acct_id, child.model_id, child.tree_no, child.node_no, child.feature,
        child.split_value, child.node_value, step.feature, child.node_value - step.node_value
    FROM (
        SELECT walk.*, 2 * node_no + coalesce(if(inputs.feature IS NULL, 0, value) > split_value, false)::INT AS next_no
        FROM walk LEFT JOIN inputs USING (part, acct_id, feature)
        WHERE walk.feature IS NOT NULL
    ) AS step
    JOIN nodes AS child ON child.model_id = step.model_id AND child.tree_no = step.tree_no AND child.node_no = next_no
)
SELECT * FROM walk
