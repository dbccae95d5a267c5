-- Each pair's lines of the last 90 days that were on display or in the leaflet.
WITH flagged AS (
    SELECT *, display OR mailer AS promoted
    FROM pair_lines
    LEFT JOIN (
        SELECT
            product_id, store_id, week_no,
            bool_or(display <> '0') AS display, bool_or(mailer <> '0') AS mailer
        FROM causal_data GROUP BY ALL
    ) USING (product_id, store_id, week_no), calendar
    WHERE day > last_day - 90
)
SELECT
    household_key, commodity_desc,
    count(*) AS line_items,
    count(*) FILTER (display) AS display_lines,
    count(*) FILTER (mailer) AS mailer_lines,
    count(*) FILTER (promoted) AS promoted_lines,
    sum(if(promoted, amount_paid, 0))::DECIMAL(28, 2) AS promoted_amount_paid,
    promoted_lines / line_items AS promoted_share
FROM flagged
GROUP BY household_key, commodity_desc
