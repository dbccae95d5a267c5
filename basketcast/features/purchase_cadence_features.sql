-- The gaps between each pair's purchase days.
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY household_key, commodity_desc ORDER BY day) AS gap
    FROM (SELECT DISTINCT household_key, commodity_desc, day FROM pair_lines WHERE day IS NOT NULL)
)
SELECT
    household_key, commodity_desc,
    count(*) AS purchase_days,
    max(last_day - day) AS days_since_first,
    min(last_day - day) AS days_since_last,
    sum(gap)::DOUBLE / nullif(count(gap), 0) AS mean_gap,
    median(gap::DOUBLE) AS median_gap,
    max(gap) AS max_gap,
    days_since_last / median_gap AS overdue_ratio
FROM gaps, calendar
GROUP BY household_key, commodity_desc
