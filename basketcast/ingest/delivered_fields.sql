-- Views of the delivered files: their header names, their data lines, and those lines' fields.
split_files AS (
    SELECT *, string_split(lower(texts[1]), ',') AS header
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS texts FROM csv_files)
),
numbered_lines AS (
    SELECT
        file_id, feed, file_name, received_at, header,
        unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM split_files
),
data_lines AS (
    SELECT *, len(fields) = len(header) AS complete
    FROM (
        SELECT *, regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1) AS fields
        FROM numbered_lines
        WHERE line_no > 1 AND line <> ''
    )
),
data_fields AS (
    SELECT *, nullif(trim(field, ' '), '') AS trimmed
    FROM (
        SELECT
            * EXCLUDE (quoted),
            if(quoted LIKE '"%"', replace(quoted[2:-2], '""', '"'), quoted) AS field
        FROM (
            SELECT
                file_id, feed, received_at, line_no,
                unnest(header) AS column_name, unnest(fields) AS quoted
            FROM data_lines
            WHERE complete
        )
    )
)
