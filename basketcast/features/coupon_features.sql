-- Coupons held in the next 30 days and redeemed in the last 90, per household and commodity.
WITH offers AS (
    SELECT DISTINCT coupon_upc, campaign, commodity_desc FROM coupon JOIN product USING (product_id)
),
held AS (
    SELECT household_key, commodity_desc, count(DISTINCT coupon_upc) AS coupons
    FROM offers JOIN campaign_table USING (campaign) JOIN campaign_desc USING (campaign), calendar
    WHERE start_day <= end_day AND start_day <= last_day + 30 AND end_day > last_day
    GROUP BY ALL
),
redeemed AS (
    SELECT household_key, commodity_desc, count(*) AS redemptions, min(last_day - day) AS days_since
    FROM (SELECT DISTINCT * FROM coupon_redempt) JOIN offers USING (coupon_upc, campaign), calendar
    WHERE day BETWEEN last_day - 89 AND last_day
    GROUP BY ALL
)
SELECT
    household_key, commodity_desc,
    coalesce(coupons, 0) AS coupons_next_30d,
    coalesce(redemptions, 0) AS redemptions_90d,
    days_since AS days_since_redemption
FROM held FULL JOIN redeemed USING (household_key, commodity_desc)
WHERE household_key IS NOT NULL AND commodity_desc IS NOT NULL
