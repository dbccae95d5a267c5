-- Labels for five periods that start 90 days before the latest day.
SELECT
    household_key, commodity_desc, as_of,
    max(if(ahead BETWEEN 1 AND 7, 1, 0)) AS purchased_7d,
    max(if(ahead BETWEEN 1 AND 14, 1, 0)) AS purchased_14d,
    max(if(ahead BETWEEN 1 AND 30, 1, 0)) AS purchased_30d,
    max(if(ahead BETWEEN 1 AND 60, 1, 0)) AS purchased_60d,
    max(if(ahead BETWEEN 1 AND 90, 1, 0)) AS purchased_90d,
    min(ahead) FILTER (ahead > 0) AS days_to_next_purchase
FROM (
    SELECT *, day_zero + last_day - 90 AS as_of, day - (last_day - 90) AS ahead
    FROM pair_lines, calendar
)
GROUP BY ALL
HAVING min(ahead) <= 0
