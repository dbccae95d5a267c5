-- Each household's five best commodities.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$baseline_scores
SELECT
    household_key,
    row_number() OVER (
        PARTITION BY household_key ORDER BY score DESC, days_since_last, commodity_desc
    )::INT AS rank,
    commodity_desc, score, days_since_last
FROM scores
WHERE score > 0
QUALIFY rank <= 5
