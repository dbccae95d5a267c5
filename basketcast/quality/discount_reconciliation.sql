-- Adjusted totals beside totals in which every null counts as 0, per store and week.
SELECT
    store_id, week_no,
    count(*) AS line_items,
    sum(amount_list)::DECIMAL(28, 2) AS amount_list,
    sum(rebuilt)::DECIMAL(28, 2) AS rebuilt_list,
    sum(total_coupon_discount)::DECIMAL(28, 2) AS total_coupon_discount,
    sum(savings)::DECIMAL(28, 2) AS coupon_savings,
    count(*) FILTER (amount_list <> rebuilt) AS list_mismatch_lines,
    count(*) FILTER (total_coupon_discount <> savings) AS coupon_mismatch_lines
FROM (
    SELECT
        *,
        -coalesce(coupon_disc, 0) - coalesce(coupon_match_disc, 0) AS savings,
        coalesce(sales_value, 0) - coalesce(retail_disc, 0) + savings AS rebuilt
    FROM lines
)
GROUP BY ALL
