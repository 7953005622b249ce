SELECT brand_id, opened, CAST(count(*) AS BIGINT) AS receipts,
       CAST(avg(trans_amt) AS DOUBLE) AS trans_amt_avg,
       CAST(quantile_cont(trans_amt, 0.5) AS DOUBLE) AS trans_amt_median
FROM (SELECT brand_id, trans_amt,
             coalesce(id IN (SELECT receipt_id FROM opens WHERE receipt_id IS NOT NULL), FALSE) AS opened
      FROM receipts) AS flagged
GROUP BY brand_id, opened
