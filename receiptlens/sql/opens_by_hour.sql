SELECT date_trunc('hour', date) AS window_start, CAST(count(*) AS BIGINT) AS opens,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM opens WHERE date IS NOT NULL
GROUP BY 1
