-- Each household's campaigns, the recent days they cover, and its baskets on those days.
WITH enrolled AS (
    SELECT DISTINCT household_key, campaign, start_day, end_day, last_day
    FROM campaign_table JOIN campaign_desc USING (campaign), calendar
    WHERE start_day <= end_day
),
covered AS (
    SELECT household_key, count(DISTINCT day) AS days, count(DISTINCT basket_id) AS baskets
    FROM (SELECT *, unnest(range(last_day - 89, last_day + 1)) AS day FROM enrolled)
    LEFT JOIN transaction_data USING (household_key, day)
    WHERE day BETWEEN start_day AND end_day
    GROUP BY ALL
)
SELECT
    household_key,
    count(*) FILTER (start_day <= last_day) AS campaigns_started,
    count(*) FILTER (start_day <= last_day AND end_day > last_day - 90) AS campaigns_90d,
    count(*) FILTER (start_day <= last_day + 30 AND end_day > last_day) AS campaigns_next_30d,
    coalesce(max(days), 0) AS campaign_days_90d,
    coalesce(max(baskets), 0) AS baskets_in_campaign_90d,
    min(last_day - start_day) FILTER (start_day <= last_day) AS days_since_campaign_start
FROM households LEFT JOIN enrolled USING (household_key) LEFT JOIN covered USING (household_key)
GROUP BY household_key
