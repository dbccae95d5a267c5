-- Buyers of each commodity before and in the last 30 days, among households known before them.
WITH population AS (
    SELECT DISTINCT household_key FROM lines, calendar
    WHERE day <= last_day - 30 AND household_key IS NOT NULL
),
pairs AS (
    SELECT * FROM ($purchase_labels) JOIN population USING (household_key)
)
SELECT
    *,
    buyers / nullif(households, 0) AS purchase_rate,
    repeat_buyers / nullif(prior_buyers, 0) AS repeat_rate,
    (buyers - repeat_buyers) / nullif(households - prior_buyers, 0) AS first_time_rate
FROM (
    SELECT
        commodity_desc,
        (SELECT count(*) FROM population) AS households,
        count(*) FILTER (seen_before) AS prior_buyers,
        count(*) FILTER (purchased = 1) AS buyers,
        count(*) FILTER (seen_before AND purchased = 1) AS repeat_buyers
    FROM (SELECT DISTINCT commodity_desc FROM product WHERE commodity_desc IS NOT NULL)
    LEFT JOIN pairs USING (commodity_desc)
    GROUP BY commodity_desc
)
