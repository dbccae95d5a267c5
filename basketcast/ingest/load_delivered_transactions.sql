-- Every data line of the purchase-line files with its status, and its values if they all fit.
WITH
$delivered_fields,
checked AS (
    SELECT
        file_id, line_no,
        map(list(column_name), list(trimmed)) AS field,
        bool_and(trimmed IS NULL OR coalesce(CASE
            WHEN column_name IN ('household_key', 'basket_id', 'product_id', 'store_id')
                THEN trimmed SIMILAR TO '-?[0-9]+' AND try_cast(trimmed AS BIGINT) IS NOT NULL
            WHEN column_name IN ('quantity', 'trans_time', 'week_no')
                THEN trimmed SIMILAR TO '-?[0-9]+' AND try_cast(trimmed AS INT) IS NOT NULL
            WHEN column_name IN ('sales_value', 'retail_disc', 'coupon_disc', 'coupon_match_disc')
                THEN trimmed SIMILAR TO '-?[0-9]{1,8}(\.[0-9]{1,2})?'
            WHEN column_name = 'day'
                THEN trimmed SIMILAR TO '[0-9]+' AND try_cast(trimmed AS INT) BETWEEN 1 AND 99999
            ELSE true
        END, false)) AS fits
    FROM data_fields
    WHERE feed = 'transaction_data'
    GROUP BY ALL
),
judged AS (
    SELECT
        file_id, line_no,
        if(complete, if(fits, 'ok', 'bad_value'), 'field_count') AS status,
        if(fits, field, NULL) AS good
    FROM data_lines LEFT JOIN checked USING (file_id, line_no)
    WHERE feed = 'transaction_data'
)
SELECT
    file_id, line_no, status,
    good['household_key']::BIGINT AS household_key,
    good['basket_id']::BIGINT AS basket_id,
    DATE '2017-12-31' + good['day']::INT AS day,
    good['product_id']::BIGINT AS product_id,
    good['quantity']::INT AS quantity,
    good['sales_value']::DECIMAL(10, 2) AS sales_value,
    good['store_id']::BIGINT AS store_id,
    good['retail_disc']::DECIMAL(10, 2) AS retail_disc,
    good['trans_time']::INT AS trans_time,
    good['week_no']::INT AS week_no,
    good['coupon_disc']::DECIMAL(10, 2) AS coupon_disc,
    good['coupon_match_disc']::DECIMAL(10, 2) AS coupon_match_disc
FROM judged
