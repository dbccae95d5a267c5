-- The 30-day features of each household and commodity as of the latest day, as columns.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$window_features
SELECT
    household_key, commodity_desc,
    COLUMNS(* EXCLUDE (as_of, suffix, household_key, commodity_desc)) AS "\0_cmd_30d"
FROM features
WHERE suffix = '_cmd_30d'
