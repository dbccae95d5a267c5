-- Whether each pair bought in the 30 days after each of the 30 newest days that can be labelled.
SELECT
    DATE '2017-12-31' + cut_off AS as_of, household_key, commodity_desc,
    max(if(day BETWEEN cut_off + 1 AND cut_off + 30, 1, 0)) AS purchased
FROM pair_lines, (SELECT as_of - 30 AS cut_off FROM last_30_days)
GROUP BY ALL
