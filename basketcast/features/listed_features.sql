-- The features of one level and window as of the latest day, one row for each key and feature.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$window_features
SELECT $keys, metric || suffix AS feature, value
FROM (SELECT * FROM features WHERE suffix = '$suffix')
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (COLUMNS(* EXCLUDE (as_of, suffix, household_key, commodity_desc)))
)
