-- The view `matrix` gives each household and commodity the features of both levels.
-- `matrix_values` lists them by name, and `matrix_preview` lays some out as columns.
$window_features,
matrix AS (
    SELECT * FROM features WHERE suffix LIKE '_cmd%'
    UNION ALL BY NAME
    SELECT pairs.commodity_desc, features.* EXCLUDE (commodity_desc)
    FROM (SELECT DISTINCT household_key, commodity_desc FROM product_lines) pairs
    JOIN features ON pairs.household_key IS NOT DISTINCT FROM features.household_key
    WHERE suffix NOT LIKE '_cmd%'
),
matrix_values AS NOT MATERIALIZED (
    SELECT household_key, commodity_desc, metric, metric || suffix AS feature, value
    FROM matrix
    UNPIVOT INCLUDE NULLS (
        value FOR metric IN (COLUMNS(* EXCLUDE (as_of, suffix, household_key, commodity_desc)))
    )
),
feature_names AS (
    SELECT metric || level || '_' || window_name AS feature
    FROM (
        SELECT count(COLUMNS(* EXCLUDE (as_of, suffix, household_key, commodity_desc))) AS "\0"
        FROM features
    )
    UNPIVOT (value FOR metric IN (COLUMNS(*))), window_kinds, (VALUES (''), ('_cmd')) levels (level)
),
matrix_preview AS (
    SELECT
        household_key, commodity_desc,
        max(days) FILTER (suffix = '_30d') AS days_30d,
        max(amount_list) FILTER (suffix = '_60d') AS amount_list_60d,
        max(days_to_days_in_set) FILTER (suffix = '_60d') AS days_to_days_in_set_60d,
        max(products_with_instore_discount) FILTER (suffix = '_90d')
            AS products_with_instore_discount_90d,
        max(total_coupon_discount) FILTER (suffix = '_1yr') AS total_coupon_discount_1yr,
        max(days_since_instore_discount) FILTER (suffix = '_1yr')
            AS days_since_instore_discount_1yr,
        max(amount_paid) FILTER (suffix = '_cmd_30d') AS amount_paid_cmd_30d,
        max(days_since_instore_discount) FILTER (suffix = '_cmd_30d')
            AS days_since_instore_discount_cmd_30d,
        max(campaign_coupon_discount) FILTER (suffix = '_cmd_60d')
            AS campaign_coupon_discount_cmd_60d,
        max(line_items) FILTER (suffix = '_cmd_90d') AS line_items_cmd_90d,
        max(manuf_coupon_discount) FILTER (suffix = '_cmd_90d') AS manuf_coupon_discount_cmd_90d,
        max(amount_paid_to_amount_list) FILTER (suffix = '_cmd_90d')
            AS amount_paid_to_amount_list_cmd_90d,
        max(baskets) FILTER (suffix = '_cmd_1yr') AS baskets_cmd_1yr
    FROM matrix
    GROUP BY ALL
)
