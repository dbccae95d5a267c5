-- The totals of each household and day.
SELECT
    household_key, DATE '2017-12-31' + day AS day,
    count(*) AS line_items,
    count(DISTINCT basket_id) AS baskets,
    sum(amount_list)::DECIMAL(28, 2) AS amount_list,
    sum(instore_discount)::DECIMAL(28, 2) AS instore_discount,
    sum(amount_paid)::DECIMAL(28, 2) AS amount_paid,
    count(*) FILTER (received_day > lines.day + 1) AS late_lines
FROM lines
WHERE household_key IS NOT NULL AND lines.day IS NOT NULL
GROUP BY ALL
