-- The rows of each predicted label.
SELECT
    label,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share,
    avg(probability) AS avg_probability,
    count(*) FILTER (is_imputed) AS imputed_rows,
    (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS frequency_rank
FROM roster_predictions
GROUP BY label
