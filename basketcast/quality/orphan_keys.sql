-- Null and unknown keys in each link between two tables.
WITH links (child_table, key_column, parent_table) AS (
    SELECT unnest(['transaction_data', 'coupon', 'causal_data']), 'product_id', 'product'
    UNION ALL
    SELECT unnest(['campaign_table', 'coupon', 'coupon_redempt']), 'campaign', 'campaign_desc'
    UNION ALL
    SELECT 'coupon_redempt', 'coupon_upc', 'coupon'
    UNION ALL
    SELECT
        unnest(['hh_demographic', 'campaign_table', 'coupon_redempt']),
        'household_key', 'transaction_data'
),
keys AS (
    SELECT source, key_column, key
    FROM (
        SELECT 'transaction_data' AS source, product_id, household_key FROM transaction_data
        UNION ALL BY NAME SELECT 'product' AS source, product_id FROM product
        UNION ALL BY NAME SELECT 'causal_data' AS source, product_id FROM causal_data
        UNION ALL BY NAME SELECT 'coupon' AS source, * FROM coupon
        UNION ALL BY NAME SELECT 'coupon_redempt' AS source, * FROM coupon_redempt
        UNION ALL BY NAME SELECT 'campaign_desc' AS source, campaign FROM campaign_desc
        UNION ALL BY NAME SELECT 'campaign_table' AS source, * FROM campaign_table
        UNION ALL BY NAME SELECT 'hh_demographic' AS source, household_key FROM hh_demographic
    )
    UNPIVOT INCLUDE NULLS (key FOR key_column IN (product_id, household_key, campaign, coupon_upc))
),
checked AS (
    SELECT links.*, child.source, child.key, parent.key IS NULL AS unmatched
    FROM links
    LEFT JOIN keys child ON (child.source, child.key_column) = (child_table, links.key_column)
    LEFT JOIN (SELECT DISTINCT * FROM keys) parent
        ON parent.source = parent_table
        AND parent.key_column = links.key_column
        AND parent.key = child.key
)
SELECT
    child_table, key_column, parent_table,
    count(source) AS row_count,
    count(source) - count(key) AS null_rows,
    count(key) FILTER (unmatched) AS orphan_rows,
    count(DISTINCT key) FILTER (unmatched) AS orphan_values
FROM checked
GROUP BY ALL
