-- The shown features of one level on each of the last 30 days.
WITH snapshot_days AS (SELECT * FROM last_30_days),
$window_features
SELECT
    DATE '2017-12-31' + as_of AS as_of, $keys,
    max(days) FILTER (suffix = '${level}_30d') AS days${level}_30d,
    max(baskets) FILTER (suffix = '${level}_30d') AS baskets${level}_30d,
    max(amount_paid) FILTER (suffix = '${level}_30d') AS amount_paid${level}_30d,
    max(days_since_instore_discount) FILTER (suffix = '${level}_30d')
        AS days_since_instore_discount${level}_30d,
    max(amount_list) FILTER (suffix = '${level}_60d') AS amount_list${level}_60d,
    max(campaign_coupon_discount) FILTER (suffix = '${level}_60d')
        AS campaign_coupon_discount${level}_60d,
    max(days_to_days_in_set) FILTER (suffix = '${level}_60d') AS days_to_days_in_set${level}_60d,
    max(line_items) FILTER (suffix = '${level}_90d') AS line_items${level}_90d,
    max(manuf_coupon_discount) FILTER (suffix = '${level}_90d')
        AS manuf_coupon_discount${level}_90d,
    max(products_with_instore_discount) FILTER (suffix = '${level}_90d')
        AS products_with_instore_discount${level}_90d,
    max(amount_paid_to_amount_list) FILTER (suffix = '${level}_90d')
        AS amount_paid_to_amount_list${level}_90d,
    max(products) FILTER (suffix = '${level}_1yr') AS products${level}_1yr,
    max(total_coupon_discount) FILTER (suffix = '${level}_1yr')
        AS total_coupon_discount${level}_1yr,
    max(days_since_instore_discount) FILTER (suffix = '${level}_1yr')
        AS days_since_instore_discount${level}_1yr
FROM features
WHERE suffix IN (SELECT '${level}_' || window_name FROM window_kinds)
    AND household_key IS NOT NULL AND commodity_desc IS NOT NULL
GROUP BY ALL
