-- How many delivered fields give each date, per column that is named like a day.
WITH
$delivered_fields
SELECT
    feed, column_name,
    DATE '2017-12-31' + if(trimmed SIMILAR TO '0*[1-9][0-9]{0,4}', trimmed, NULL)::INT AS day_date,
    count(*) AS field_count
FROM data_fields
WHERE column_name LIKE '%day'
GROUP BY ALL
