-- Every purchase line with its list price and its discounts by kind.
SELECT
    household_key, basket_id, week_no, day_zero + day AS day, trans_time, store_id, product_id,
    amount_list::DECIMAL(18, 2) AS amount_list,
    COLUMNS('_discount')::DECIMAL(18, 2),
    amount_paid::DECIMAL(18, 2) AS amount_paid,
    quantity AS units
FROM lines, calendar
