-- Each distinct redemption with the coupon lines of that household and day that it covers.
WITH redemptions AS (SELECT DISTINCT * FROM coupon_redempt WHERE COLUMNS(*) IS NOT NULL),
coupon_lines AS (
    SELECT * FROM transaction_data JOIN (SELECT DISTINCT * FROM coupon) USING (product_id)
    WHERE coupon_disc < 0
)
SELECT
    household_key, DATE '2017-12-31' + day AS day, coupon_upc, campaign,
    count(coupon_disc) AS matched_lines,
    coalesce(-sum(coupon_disc), 0)::DECIMAL(28, 2) AS coupon_amount
FROM redemptions LEFT JOIN coupon_lines USING (household_key, day, coupon_upc, campaign)
GROUP BY ALL
