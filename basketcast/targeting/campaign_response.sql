-- Each campaign's redeemers, and its households' spending during it and before it.
WITH enrolled AS (
    SELECT DISTINCT campaign, household_key, start_day, end_day
    FROM campaign_table JOIN campaign_desc USING (campaign)
    WHERE household_key IS NOT NULL
),
responses AS (
    SELECT
        campaign,
        count(DISTINCT household_key) AS households,
        count(DISTINCT household_key) FILTER (day BETWEEN start_day AND end_day) AS redeeming
    FROM enrolled LEFT JOIN coupon_redempt USING (campaign, household_key)
    GROUP BY ALL
),
spending AS (
    SELECT
        campaign,
        sum(amount_paid) FILTER (day >= start_day) AS paid_during,
        sum(amount_paid) FILTER (day < start_day) AS paid_before,
        sum(amount_paid) FILTER (day >= start_day AND covered) AS covered_paid_during,
        sum(amount_paid) FILTER (day < start_day AND covered) AS covered_paid_before
    FROM enrolled
    JOIN lines USING (household_key)
    LEFT JOIN (SELECT DISTINCT campaign, product_id, true AS covered FROM coupon)
        USING (campaign, product_id)
    WHERE start_day <= end_day AND day BETWEEN 2 * start_day - end_day - 1 AND end_day
    GROUP BY ALL
)
SELECT
    campaign,
    coalesce(households, 0) AS enrolled,
    coalesce(redeeming, 0) AS redeemers,
    redeeming / households AS redemption_rate,
    coalesce(COLUMNS('.*paid_.*'), 0)::DECIMAL(28, 2) AS "\0"
FROM campaign_desc LEFT JOIN responses USING (campaign) LEFT JOIN spending USING (campaign)
