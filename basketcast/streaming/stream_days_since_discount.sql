-- Days since each kind of discount per household, where a line without it counts as 29.
SELECT
    household_key,
    max(day_zero + day) AS last_purchase,
    min(if(COLUMNS('.*_discount'), last_day - day, 29))::DOUBLE AS "days_since_\0_30d"
FROM (
    SELECT
        household_key, day,
        retail_disc < 0 AS instore_discount,
        coupon_disc < 0 AND coalesce(coupon_match_disc, 0) = 0 AS campaign_coupon_discount,
        coupon_disc < 0 AND coupon_match_disc <> 0 AS manuf_coupon_discount,
        coupon_match_disc > coupon_disc AS total_coupon_discount
    FROM transaction_data
), calendar
WHERE household_key IS NOT NULL AND day IS NOT NULL
GROUP BY household_key
