-- Clean attributes per shopping household, with its 90-day spending and that of its peers.
WITH spending AS (
    SELECT household_key, sum(if(day > last_day - 90, amount_paid, 0)) AS paid
    FROM lines, calendar WHERE household_key IS NOT NULL GROUP BY ALL
),
cleaned AS (
    SELECT
        household_key,
        household_key IN (SELECT household_key FROM hh_demographic) AS has_demographics,
        coalesce(nullif(lower(trim(COLUMNS('.*_(desc|code)'), ' ')), ''), 'unknown') AS "\0",
        paid::DECIMAL(28, 2) AS amount_paid_90d
    FROM spending LEFT JOIN hh_demographic USING (household_key)
)
SELECT
    *,
    count(*) OVER alike AS peers,
    (sum(amount_paid_90d) OVER alike)::DOUBLE / count(*) OVER alike AS peer_amount_paid_90d
FROM cleaned
WINDOW alike AS (PARTITION BY age_desc, income_desc)
