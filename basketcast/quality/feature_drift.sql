-- The population stability index of four 30-day features between 30 days ago and the latest day.
WITH pairs AS (
    SELECT
        back, household_key, commodity_desc,
        count(DISTINCT day) FILTER (recent) AS days,
        count(DISTINCT basket_id) FILTER (recent) AS baskets,
        count(*) FILTER (recent) AS line_items,
        sum(amount_paid) FILTER (recent) AS amount_paid
    FROM (
        SELECT *, day > last_day - back - 30 AS recent
        FROM pair_lines, calendar, (VALUES (30), (0)) snapshots (back)
        WHERE day <= last_day - back
    )
    GROUP BY ALL
),
names AS (SELECT ['days', 'baskets', 'line_items', 'amount_paid'] AS names),
listed AS (
    SELECT
        back, unnest(names) AS feature,
        unnest(if(line_items > 0, [days, baskets, line_items, amount_paid], []))::DOUBLE AS value
    FROM pairs, names
),
cuts AS (
    SELECT feature, tenths, min(value) AS cut
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY feature ORDER BY value) AS up_to,
            count(*) OVER (PARTITION BY feature) AS n
        FROM listed WHERE back = 30 AND value IS NOT NULL
    ), range(1, 10) deciles (tenths)
    WHERE up_to * 10 >= tenths * n
    GROUP BY ALL
),
bins AS (
    SELECT *, lag(cut, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY cut) AS above
    FROM (
        SELECT feature, cut FROM cuts
        UNION SELECT unnest(names), 'inf'::DOUBLE FROM names
        UNION SELECT unnest(names), NULL FROM names
    )
),
counted AS (
    SELECT
        bins.feature,
        count(*) FILTER (back = 30) + 0.5::DOUBLE AS base,
        count(*) FILTER (back = 0) + 0.5::DOUBLE AS later
    FROM bins
    LEFT JOIN listed ON bins.feature = listed.feature
        AND ((value > above AND value <= cut) OR (value IS NULL AND cut IS NULL))
    GROUP BY bins.feature, cut
)
SELECT
    feature,
    (SELECT count(*) FROM pairs WHERE back = 30) AS base_pairs,
    (SELECT count(*) FROM pairs WHERE back = 0) AS current_pairs,
    count(*)::INT AS bins,
    sum((later_share - base_share) * ln(later_share / base_share)) AS psi
FROM (
    SELECT
        feature,
        base / sum(base) OVER (PARTITION BY feature) AS base_share,
        later / sum(later) OVER (PARTITION BY feature) AS later_share
    FROM counted
)
GROUP BY feature
