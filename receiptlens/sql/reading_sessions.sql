, dated AS (
  SELECT receipt_id, date, date - lag(date) OVER (PARTITION BY receipt_id ORDER BY date) AS pause
  FROM opens WHERE receipt_id IS NOT NULL AND date IS NOT NULL
),
numbered AS (
  SELECT receipt_id, date,
    sum(CASE WHEN pause <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY receipt_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS reading_no
  FROM dated
)
SELECT receipt_id, CAST(reading_no AS BIGINT) AS reading_no, min(date) AS started, max(date) AS ended, count(*) AS opens
FROM numbered GROUP BY receipt_id, reading_no
