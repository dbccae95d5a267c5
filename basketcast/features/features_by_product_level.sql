-- 90-day totals per household and department, commodity, sub-commodity or manufacturer.
WITH recent AS (
    SELECT *, sum(amount_paid) OVER (PARTITION BY household_key) AS all_paid
    FROM lines, calendar
    WHERE day > last_day - 90 AND household_key IS NOT NULL
),
levels AS (
    SELECT
        product_id,
        unnest(['department', 'commodity_desc', 'sub_commodity_desc', 'manufacturer']) AS level,
        unnest([department, commodity_desc, sub_commodity_desc, manufacturer::TEXT]) AS level_value
    FROM product
)
SELECT
    household_key, level, level_value,
    count(DISTINCT day) AS days,
    count(DISTINCT basket_id) AS baskets,
    count(*) AS line_items,
    sum(amount_paid)::DECIMAL(28, 2) AS amount_paid,
    sum(amount_paid)::DOUBLE / nullif(max(all_paid), 0)::DOUBLE AS share_of_paid
FROM recent JOIN levels USING (product_id)
WHERE level_value IS NOT NULL
GROUP BY household_key, level, level_value
