-- Buyers in each tenth of the pairs, ranked by their scores of 30 days ago.
WITH snapshot_days AS (SELECT last_day - 30 AS as_of FROM calendar),
$baseline_scores,
deciles AS (
    SELECT
        (10 * (place - 1) // n + 1)::INT AS decile,
        count(*) AS pairs,
        sum(purchased)::BIGINT AS buyers,
        sum(round(score * 12)) / (12 * count(*)) AS mean_score
    FROM (
        SELECT
            *,
            row_number() OVER (ORDER BY score DESC, household_key, commodity_desc) AS place,
            count(*) OVER () AS n
        FROM scores
    )
    GROUP BY decile
)
SELECT
    *,
    buyers / pairs AS purchase_rate,
    purchase_rate / (nullif(sum(buyers) OVER (), 0) / sum(pairs) OVER ()) AS lift,
    sum(buyers) OVER (ORDER BY decile) / nullif(sum(buyers) OVER (), 0) AS cumulative_gain
FROM deciles
