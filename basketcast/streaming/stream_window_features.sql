-- The 30, 60 and 90 day features of the pairs with a line in the last 90 days.
SELECT
    household_key, commodity_desc, day_zero + last_day AS as_of,
    nullif(count(DISTINCT day) FILTER (age < 30), 0)::DOUBLE AS days_cmd_30d,
    nullif(count(*) FILTER (age < 30), 0)::DOUBLE AS line_items_cmd_30d,
    (sum(amount_paid) FILTER (age < 30))::DOUBLE AS amount_paid_cmd_30d,
    nullif(count(DISTINCT day) FILTER (age < 60), 0)::DOUBLE AS days_cmd_60d,
    nullif(count(*) FILTER (age < 60), 0)::DOUBLE AS line_items_cmd_60d,
    (sum(amount_paid) FILTER (age < 60))::DOUBLE AS amount_paid_cmd_60d,
    count(DISTINCT day)::DOUBLE AS days_cmd_90d,
    count(*)::DOUBLE AS line_items_cmd_90d,
    sum(amount_paid)::DOUBLE AS amount_paid_cmd_90d
FROM (SELECT *, last_day - day AS age FROM pair_lines, calendar)
WHERE age < 90
GROUP BY ALL
