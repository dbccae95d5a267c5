-- Each checkout with its household's best score on the last 30th day before it.
WITH snapshot_days AS (SELECT unnest(range(30, last_day + 1, 30))::INT AS as_of FROM calendar),
$baseline_scores,
best AS (
    SELECT * FROM scores WHERE score > 0
    QUALIFY row_number() OVER (
        PARTITION BY as_of, household_key ORDER BY score DESC, commodity_desc
    ) = 1
),
checkouts AS (
    SELECT DISTINCT household_key, basket_id, day, nullif((day - 1) // 30 * 30, 0) AS as_of
    FROM transaction_data
    WHERE household_key IS NOT NULL AND basket_id IS NOT NULL AND day IS NOT NULL
)
SELECT
    household_key, basket_id, DATE '2017-12-31' + day AS day, DATE '2017-12-31' + as_of AS as_of,
    commodity_desc, score
FROM checkouts LEFT JOIN best USING (as_of, household_key)
