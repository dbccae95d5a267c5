-- Area under the ROC curve, from the buyers' mean ranks, and Brier score; also for all together.
WITH snapshot_days AS (SELECT last_day - 30 AS as_of FROM calendar),
$baseline_scores,
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM (SELECT unnest([commodity_desc, NULL]) AS commodity_desc, score, purchased FROM scores)
    WINDOW by_score AS (PARTITION BY commodity_desc ORDER BY score)
)
SELECT
    commodity_desc,
    count(*) AS pairs,
    sum(purchased)::BIGINT AS buyers,
    (sum(mean_rank * purchased) - buyers * (buyers + 1) / 2) / nullif(buyers * (pairs - buyers), 0)
        AS auc,
    avg(pow(score - purchased, 2)) AS brier
FROM ranked
GROUP BY commodity_desc
