-- The accounts that both, one or neither of every two models flags.
SELECT
    a.model_id AS model_a,
    b.model_id AS model_b,
    count(*) FILTER (a.label = 1 AND b.label = 1) AS both_flag,
    count(*) FILTER (a.label > b.label) AS only_a,
    count(*) FILTER (a.label < b.label) AS only_b,
    count(*) FILTER (a.label = 0 AND b.label = 0) AS neither_flag,
    count(*) FILTER (a.label > b.label AND a.alert_flag = 1) AS only_a_alerted,
    count(*) FILTER (a.label < b.label AND a.alert_flag = 1) AS only_b_alerted,
    avg(abs(a.probability - b.probability)) AS mean_abs_diff
FROM labelled_scores AS a JOIN labelled_scores AS b ON a.acct_id = b.acct_id AND a.model_id < b.model_id
GROUP BY model_a, model_b
