SELECT CAST(avg(open_count) AS DOUBLE) AS avg_opens
FROM (SELECT receipt_id, count(DISTINCT id) AS open_count FROM opens GROUP BY receipt_id) AS per_receipt
