-- The number of purchase lines that fail each check.
WITH contents AS (SELECT DISTINCT * EXCLUDE (received_at) FROM transaction_data),
baskets AS (
    SELECT basket_id, count(DISTINCT household_key) AS households, count(DISTINCT day) AS days
    FROM transaction_data GROUP BY ALL
),
failures AS (
    SELECT
        count(*) AS total_rows,
        count(*) - count(household_key) AS null_household_key,
        count(*) - count(basket_id) AS null_basket_id,
        count(*) - count(day) AS null_day,
        count(*) - count(product_id) AS null_product_id,
        count(*) - count(sales_value + retail_disc + coupon_disc + coupon_match_disc) AS null_money,
        count(*) FILTER (greatest(retail_disc, coupon_disc, coupon_match_disc) > 0)
            AS positive_discount,
        count(*) FILTER (sales_value < 0) AS negative_sales_value,
        count(*) FILTER (received_day > day + 1) AS late,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_data)) AS exact_repeat,
        count(*) - (SELECT count(*) FROM contents) AS content_repeat,
        count(*) FILTER (households > 1) AS basket_many_households,
        count(*) FILTER (days > 1) AS basket_many_days
    FROM lines LEFT JOIN baskets USING (basket_id)
)
SELECT check_name, failed_rows, total_rows
FROM failures UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
