-- Each snapshot as the last run that wrote it knew it.
WITH snapshots AS (
    SELECT *, least(as_of + 2, last_day) AS run_day
    FROM (SELECT *, unnest(range(last_day - 31, last_day + 1))::INT AS as_of FROM calendar)
)
SELECT
    day_zero + as_of AS as_of, household_key, day_zero + run_day AS run_date,
    count(DISTINCT day)::DOUBLE AS days_30d,
    count(DISTINCT basket_id)::DOUBLE AS baskets_30d,
    count(*)::DOUBLE AS line_items_30d,
    sum(amount_paid)::DOUBLE AS amount_paid_30d
FROM lines JOIN snapshots ON day BETWEEN as_of - 29 AND as_of AND received_day <= run_day
WHERE household_key IS NOT NULL
GROUP BY ALL
