-- The narrowest type that fits each column of each feed.
WITH
$delivered_fields,
named AS (
    SELECT feed, column_name, count(*) AS files
    FROM (SELECT feed, unnest(header) AS column_name FROM split_files WHERE texts[1] <> '')
    GROUP BY ALL
),
counted AS (
    SELECT
        feed, column_name,
        count(trimmed) AS value_count,
        count(*) - count(trimmed) AS null_count,
        count(*) FILTER (trimmed NOT SIMILAR TO '-?[0-9]+(\.[0-9]+)?') AS non_numbers,
        count(try_cast(trimmed AS INT)) FILTER (trimmed SIMILAR TO '-?[0-9]+') AS ints,
        count(try_cast(trimmed AS BIGINT)) FILTER (trimmed SIMILAR TO '-?[0-9]+') AS bigints
    FROM data_fields
    GROUP BY ALL
)
SELECT
    feed, column_name,
    CASE
        WHEN coalesce(value_count, 0) = 0 OR non_numbers > 0 THEN 'string'
        WHEN ints = value_count THEN 'int'
        WHEN bigints = value_count THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    files,
    coalesce(value_count, 0) AS value_count,
    coalesce(null_count, 0) AS null_count,
    coalesce(non_numbers, 0) AS non_numbers
FROM named LEFT JOIN counted USING (feed, column_name)
