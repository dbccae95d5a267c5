-- Each feature's mean by label and its correlation with the label, over the training rows.
WITH snapshot_days AS (SELECT last_day - 30 AS as_of FROM calendar),
$matrix_views
SELECT
    feature,
    count(value) AS value_count,
    avg(filled) FILTER (purchased = 1) AS mean_buyers,
    avg(filled) FILTER (purchased = 0) AS mean_others,
    if(min(filled) < max(filled) AND min(purchased) < max(purchased), corr(filled, purchased), NULL)
        AS correlation
FROM (SELECT *, coalesce(value, 0) AS filled FROM matrix_values)
JOIN (SELECT * FROM ($purchase_labels) WHERE seen_before) USING (household_key, commodity_desc)
RIGHT JOIN feature_names USING (feature)
GROUP BY feature
