-- The views that every definition may use. Days are day numbers; day_zero + n is the date of one.
calendar AS (
    SELECT min(day) AS first_day, max(day) AS last_day, DATE '2017-12-31' AS day_zero
    FROM transaction_data
),
lines AS NOT MATERIALIZED (
    SELECT
        *,
        coalesce(sales_value - (retail_disc + coupon_disc + coupon_match_disc), 0) AS amount_list,
        coalesce(if(coupon_match_disc <> 0, 0, -coupon_disc), 0) AS campaign_coupon_discount,
        coalesce(if(coupon_match_disc <> 0, -coupon_disc, 0), 0) AS manuf_coupon_discount,
        coalesce(-coupon_match_disc, 0) AS manuf_coupon_match_discount,
        coalesce(coupon_match_disc - coupon_disc, 0) AS total_coupon_discount,
        coalesce(-retail_disc, 0) AS instore_discount,
        coalesce(sales_value, 0) AS amount_paid,
        make_timestamp(epoch_us(received_at))::DATE - DATE '2017-12-31' AS received_day
    FROM transaction_data
),
product_lines AS NOT MATERIALIZED (
    SELECT * FROM lines JOIN product USING (product_id)
),
pair_lines AS NOT MATERIALIZED (
    SELECT * FROM product_lines WHERE household_key IS NOT NULL AND commodity_desc IS NOT NULL
),
households AS (
    SELECT DISTINCT household_key FROM transaction_data WHERE household_key IS NOT NULL
),
last_30_days AS (
    SELECT unnest(range(last_day - 29, last_day + 1))::INT AS as_of FROM calendar
),
window_kinds (window_name, length, ends_before) AS (
    VALUES ('30d', 30, 0), ('60d', 60, 0), ('90d', 90, 0), ('1yr', 30, 335)
)
