SELECT brand_id, CAST(count(delay_seconds) AS BIGINT) AS opened_receipts,
       CAST(avg(delay_seconds) AS DOUBLE) AS delay_avg_seconds,
       CAST(quantile_cont(delay_seconds, 0.5) AS DOUBLE) AS delay_median_seconds
FROM (SELECT r.brand_id,
             CAST(epoch_us(f.first_open) - epoch_us(r.date) AS DOUBLE) / 1000000 AS delay_seconds
      FROM receipts r
      JOIN (SELECT receipt_id, min(date) AS first_open FROM opens
            WHERE receipt_id IS NOT NULL AND date IS NOT NULL GROUP BY receipt_id) f
        ON f.receipt_id = r.id
      WHERE r.date IS NOT NULL) AS d
GROUP BY brand_id
