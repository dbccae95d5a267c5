-- Sold products and purchase lines per value of a catalogue column.
SELECT $column, count(DISTINCT product_id) AS products, count(*) AS purchases
FROM product_lines
GROUP BY ALL
