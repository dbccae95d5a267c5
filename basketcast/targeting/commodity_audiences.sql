-- The best tenth of each commodity's recent buyers.
WITH snapshot_days AS (SELECT last_day AS as_of FROM calendar),
$baseline_scores
SELECT
    commodity_desc, household_key,
    row_number() OVER (
        PARTITION BY commodity_desc ORDER BY score DESC, amount_paid_360d DESC, household_key
    ) AS rank,
    score, amount_paid_360d,
    count(*) OVER (PARTITION BY commodity_desc) AS candidates
FROM scores
WHERE score > 0
QUALIFY rank <= (candidates + 9) // 10
