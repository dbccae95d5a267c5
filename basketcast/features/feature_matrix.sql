-- The shown columns of the feature matrix as of the latest day.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$matrix_views
SELECT * FROM matrix_preview
