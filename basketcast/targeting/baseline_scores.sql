-- The view `scores`: each pair seen by a day in the view `snapshot_days`, with its score then.
scores AS (
    SELECT
        as_of, household_key, commodity_desc,
        count(DISTINCT age // 30) FILTER (age BETWEEN 0 AND 359) / 12 AS score,
        min(age) FILTER (age >= 0) AS days_since_last,
        (sum(amount_paid) FILTER (age BETWEEN 0 AND 359))::DECIMAL(28, 2) AS amount_paid_360d,
        max(if(age BETWEEN -30 AND -1, 1, 0)) AS purchased
    FROM (SELECT *, as_of - day AS age FROM pair_lines, snapshot_days)
    GROUP BY as_of, household_key, commodity_desc
    HAVING max(age) >= 0
)
