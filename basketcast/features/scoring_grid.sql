-- Every household against every commodity, with the 90-day totals of both.
WITH of_household AS (
    SELECT
        household_key,
        count(DISTINCT basket_id)::DOUBLE AS baskets_90d,
        sum(amount_paid)::DOUBLE AS amount_paid_90d
    FROM lines, calendar WHERE day > last_day - 90 GROUP BY ALL
),
of_pair AS (
    SELECT
        household_key, commodity_desc,
        count(DISTINCT basket_id)::DOUBLE AS baskets_cmd_90d,
        sum(amount_paid)::DOUBLE AS amount_paid_cmd_90d
    FROM pair_lines, calendar WHERE day > last_day - 90 GROUP BY ALL
),
grid AS (
    SELECT
        *,
        (household_key, commodity_desc) IN (SELECT (household_key, commodity_desc) FROM pair_lines)
            AS ever_bought
    FROM households, (SELECT DISTINCT commodity_desc FROM product WHERE commodity_desc IS NOT NULL)
)
SELECT *
FROM grid
LEFT JOIN of_household USING (household_key)
LEFT JOIN of_pair USING (household_key, commodity_desc)
