-- Every purchase line adjusted, with its commodity and the time it was received.
SELECT
    household_key, basket_id, week_no, day_zero + day AS day, trans_time, store_id, product_id,
    amount_list::DECIMAL(18, 2) AS amount_list,
    COLUMNS('_discount')::DECIMAL(18, 2),
    amount_paid::DECIMAL(18, 2) AS amount_paid,
    quantity AS units, commodity_desc, received_at
FROM lines LEFT JOIN product USING (product_id), calendar
