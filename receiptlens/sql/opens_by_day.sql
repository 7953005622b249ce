SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS opens,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM opens GROUP BY 1
