-- The label of each pair that was active before a 30th day whose next 30 days have passed.
SELECT
    DATE '2017-12-31' + cut_off AS as_of, household_key, commodity_desc,
    count(*) FILTER (day <= cut_off) AS line_items_cmd_30d,
    max(if(day > cut_off, 1, 0)) AS purchased
FROM pair_lines
JOIN (SELECT unnest(range(30, last_day - 29, 30))::INT AS cut_off FROM calendar)
    ON day BETWEEN cut_off - 29 AND cut_off + 30
GROUP BY ALL
HAVING line_items_cmd_30d > 0
