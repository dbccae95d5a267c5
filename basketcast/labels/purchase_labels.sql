-- Whether each pair bought in the last 30 days, and whether it had bought before them.
SELECT
    household_key, commodity_desc, day_zero + last_day - 30 AS as_of,
    max(if(day > last_day - 30, 1, 0)) AS purchased,
    coalesce(bool_or(day <= last_day - 30), false) AS seen_before
FROM pair_lines, calendar
WHERE last_day IS NOT NULL
GROUP BY ALL
