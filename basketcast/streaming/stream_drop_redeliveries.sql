-- Each purchase line once, whenever it was received.
SELECT DISTINCT * EXCLUDE (received_at) REPLACE (DATE '2017-12-31' + day AS day)
FROM transaction_data
