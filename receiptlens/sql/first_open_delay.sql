SELECT r.id, r.brand_id, r.date AS receipt_date, f.first_open,
       CAST(epoch_us(f.first_open) - epoch_us(r.date) AS DOUBLE) / 1000000 AS delay_seconds
FROM receipts r
JOIN (SELECT receipt_id, min(date) AS first_open FROM opens
      WHERE receipt_id IS NOT NULL AND date IS NOT NULL GROUP BY receipt_id) f
  ON f.receipt_id = r.id
