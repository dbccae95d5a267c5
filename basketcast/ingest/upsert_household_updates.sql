-- The demographics after each household's last delivered update.
WITH
$delivered_fields,
update_lines AS (
    SELECT received_at, file_id, line_no, map(list(column_name), list(nullif(field, ''))) AS field
    FROM data_fields
    WHERE feed = 'hh_demographic'
    GROUP BY ALL
),
winners AS (
    SELECT try_cast(field['household_key'] AS BIGINT) AS household_key, field, file_id
    FROM update_lines
    WHERE field['household_key'] SIMILAR TO '[0-9]{1,18}'
    QUALIFY row_number() OVER (
        PARTITION BY household_key ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT
    household_key, age_desc, marital_status_code, income_desc, homeowner_desc, hh_comp_desc,
    household_size_desc, kid_category_desc, 'kept' AS action, NULL::BIGINT AS file_id
FROM hh_demographic ANTI JOIN winners USING (household_key)
UNION ALL
SELECT
    household_key, field['age_desc'], field['marital_status_code'], field['income_desc'],
    field['homeowner_desc'], field['hh_comp_desc'], field['household_size_desc'],
    field['kid_category_desc'],
    if(household_key IN (SELECT household_key FROM hh_demographic), 'updated', 'inserted'), file_id
FROM winners
