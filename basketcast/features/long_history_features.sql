-- Household totals over the longest range that each of the last 30 days can look back on.
WITH ranges AS (
    SELECT as_of, household_key, day_zero, last_day - first_day - 28 AS length
    FROM last_30_days, households, calendar
    WHERE length >= 1
),
totals AS (
    SELECT
        as_of, household_key,
        count(DISTINCT day)::DOUBLE AS days,
        count(DISTINCT basket_id)::DOUBLE AS baskets,
        (count(DISTINCT product_id) FILTER (retail_disc < 0))::DOUBLE
            AS products_with_instore_discount,
        count(*)::DOUBLE AS line_items,
        sum(amount_paid)::DOUBLE AS amount_paid
    FROM ranges JOIN lines USING (household_key)
    WHERE day <= as_of AND day > as_of - length
    GROUP BY ALL
)
SELECT
    day_zero + as_of AS as_of, household_key, day_zero + as_of - length + 1 AS first_date,
    totals.* EXCLUDE (as_of, household_key),
    amount_paid / length AS amount_paid_per_days_in_set
FROM ranges LEFT JOIN totals USING (as_of, household_key)
