-- The dates of each window, and the lines, days and households in it.
WITH windows AS (
    SELECT *, last_day - ends_before - length + 1 AS starts, last_day - ends_before AS ends
    FROM calendar, window_kinds
)
SELECT
    window_name, day_zero + starts AS first_date, day_zero + ends AS last_date,
    length AS days_in_window,
    count(day) AS line_items,
    count(DISTINCT day) AS active_days,
    count(DISTINCT household_key) AS households,
    coalesce(first_day <= starts, false) AS covered
FROM windows LEFT JOIN transaction_data ON day BETWEEN starts AND ends
GROUP BY ALL
