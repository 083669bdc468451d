-- Each model's threshold, 0.5 unless its file holds a number.
SELECT
    model_id,
    model_id = max(model_id) OVER () AS is_newest,
    coalesce(
        CASE WHEN json_valid(threshold_json) THEN
            CASE WHEN json_type(threshold_json, '$.best_threshold') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (threshold_json ->> '$.best_threshold')::DOUBLE
            END
        END,
        0.5
    ) AS threshold
FROM risk_models
