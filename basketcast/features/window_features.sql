-- The view `features`: the 94 metrics per key, level, window and day in the view `snapshot_days`.
-- `suffix` names level and window. At household level commodity_desc is the empty text.
windows AS (
    SELECT *, as_of - ends_before AS window_end FROM snapshot_days, window_kinds
),
level_lines AS NOT MATERIALIZED (
    SELECT
        level, household_key, commodity_desc, day, basket_id, product_id, amount_list,
        instore_discount, campaign_coupon_discount, manuf_coupon_discount, total_coupon_discount,
        amount_paid
    FROM (
        SELECT *, '' AS level, '' AS commodity_desc FROM lines
        UNION ALL BY NAME
        SELECT *, '_cmd' AS level FROM product_lines
    )
),
totals AS (
    SELECT
        as_of, window_name, level, household_key, commodity_desc,
        count(DISTINCT day) AS days,
        count(DISTINCT basket_id) AS baskets,
        count(product_id) AS products,
        count(*) AS line_items,
        sum(COLUMNS('^amount_.*|.*_discount'))::DOUBLE AS "\0",
        count(DISTINCT if(COLUMNS('.*_discount') > 0, day, NULL)) AS "days_with_\0",
        count(DISTINCT if(COLUMNS('.*_discount') > 0, basket_id, NULL)) AS "baskets_with_\0",
        count(DISTINCT if(COLUMNS('.*_discount') > 0, product_id, NULL)) AS "products_with_\0",
        sum(if(COLUMNS('.*_discount') > 0, 1, NULL)) AS "line_items_with_\0"
    FROM level_lines JOIN windows ON day <= window_end AND day > window_end - length
    GROUP BY as_of, window_name, level, household_key, commodity_desc
),
ratios AS (
    SELECT
        *,
        COLUMNS('^(baskets|products|line_items|(amount|instore|campaign|manuf|total)_.*)\z')
            / nullif(days, 0) AS "\0_per_day",
        COLUMNS('^days_with_.*') / nullif(days, 0) AS "\0_per_days",
        COLUMNS('^(days|products)\z') / length AS "\0_to_days_in_set",
        COLUMNS('^(baskets|line_items|(amount|instore|campaign|manuf|total|days_with)_.*)\z')
            / length AS "\0_per_days_in_set",
        COLUMNS('^(products|line_items|(amount|instore|campaign|manuf|total)_.*)\z')
            / nullif(baskets, 0) AS "\0_per_basket",
        COLUMNS('^baskets_with_.*') / nullif(baskets, 0) AS "\0_per_baskets",
        COLUMNS('^(line_items|(amount|instore|campaign|manuf|total|products_with)_.*)\z')
            / nullif(products, 0) AS "\0_per_product",
        COLUMNS('^(amount|instore|campaign|manuf|total|products_with)_.*')
            / line_items AS "\0_per_line_item",
        COLUMNS('^(amount_paid|(campaign|manuf|total)_.*)\z')
            / nullif(amount_list, 0) AS "\0_to_amount_list"
    FROM totals JOIN window_kinds USING (window_name)
),
days_since AS (
    SELECT
        as_of, window_name, level, household_key, commodity_desc,
        min(if(COLUMNS('.*_discount') > 0, window_end - day, length - 1)) AS "days_since_\0"
    FROM level_lines JOIN windows ON day <= window_end
    GROUP BY as_of, window_name, level, household_key, commodity_desc
),
features AS (
    SELECT
        as_of, level || '_' || window_name AS suffix, household_key, commodity_desc,
        COLUMNS(* EXCLUDE (
            as_of, window_name, level, household_key, commodity_desc, length, ends_before
        ))::DOUBLE
    FROM (
        SELECT as_of, window_name, anchor.*
        FROM windows, (SELECT DISTINCT level, household_key, commodity_desc FROM level_lines) anchor
    )
    LEFT JOIN ratios USING (as_of, window_name, level, household_key, commodity_desc)
    LEFT JOIN days_since USING (as_of, window_name, level, household_key, commodity_desc)
)
