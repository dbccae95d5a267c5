-- Counts, range, mean and spread of each feature over the rows of the matrix.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$matrix_views
SELECT
    feature,
    count(value) AS value_count,
    count(metric) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean,
    stddev_samp(value) AS stddev
FROM feature_names LEFT JOIN matrix_values USING (feature)
GROUP BY ALL
