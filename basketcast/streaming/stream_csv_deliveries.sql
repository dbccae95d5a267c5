-- The deliveries and versions of each file, and the lines of its versions.
WITH
$delivered_fields,
versions AS (
    SELECT
        feed, file_name, min(file_id) AS file_id, count(*) AS copies, min(received_at) AS first_seen
    FROM csv_files
    GROUP BY feed, file_name, file_text
),
line_counts AS (
    SELECT file_id, count(*) FILTER (complete) AS loaded, count(*) FILTER (NOT complete) AS rejected
    FROM data_lines GROUP BY ALL
)
SELECT
    feed, file_name,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS versions,
    min(first_seen) AS first_received_at,
    coalesce(sum(loaded), 0)::BIGINT AS lines_loaded,
    coalesce(sum(rejected), 0)::BIGINT AS lines_rejected
FROM versions LEFT JOIN line_counts USING (file_id)
GROUP BY ALL
