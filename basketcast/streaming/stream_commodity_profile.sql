-- Sold products, buying households and purchase lines per commodity.
SELECT
    commodity_desc,
    count(DISTINCT product_id) AS products,
    count(DISTINCT household_key) AS households,
    count(*) AS purchases
FROM product_lines
GROUP BY ALL
