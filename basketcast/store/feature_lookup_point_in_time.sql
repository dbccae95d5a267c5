-- Each household and redemption day with the newest weekly snapshot from before it.
WITH snapshots AS (
    SELECT
        household_key, as_of,
        count(DISTINCT basket_id)::DOUBLE AS baskets_30d,
        count(*)::DOUBLE AS line_items_30d,
        sum(amount_paid)::DOUBLE AS amount_paid_30d
    FROM lines
    JOIN (SELECT unnest(range(7, last_day + 1, 7))::INT AS as_of FROM calendar)
        ON day BETWEEN as_of - 29 AND as_of
    GROUP BY ALL
),
asked AS (
    SELECT household_key, day, count(*) AS redemptions
    FROM coupon_redempt WHERE household_key IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT
    asked.household_key, DATE '2017-12-31' + day AS day, redemptions,
    DATE '2017-12-31' + as_of AS as_of, baskets_30d, line_items_30d, amount_paid_30d
FROM asked ASOF LEFT JOIN snapshots
    ON asked.household_key = snapshots.household_key AND asked.day > snapshots.as_of
