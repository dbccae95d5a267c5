-- The 30-day household totals that changed after their snapshot day.
SELECT
    DATE '2017-12-31' + as_of AS as_of, household_key,
    count(*) FILTER (known) AS line_items_known,
    count(*) AS line_items_final,
    count(DISTINCT basket_id) FILTER (known) AS baskets_known,
    count(DISTINCT basket_id) AS baskets_final,
    sum(if(known, amount_paid, 0))::DECIMAL(28, 2) AS amount_paid_known,
    sum(amount_paid)::DECIMAL(28, 2) AS amount_paid_final,
    max(received_at) AS settled_at
FROM (
    SELECT *, received_day <= as_of AS known
    FROM lines JOIN last_30_days ON day BETWEEN as_of - 29 AND as_of
    WHERE household_key IS NOT NULL
)
GROUP BY ALL
HAVING NOT bool_and(known)
