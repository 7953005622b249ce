SELECT CAST(avg(trans_amt) AS DOUBLE) AS trans_amt_avg,
       CAST(quantile_cont(trans_amt, 0.5) AS DOUBLE) AS trans_amt_median
FROM receipts
WHERE id IN (SELECT receipt_id FROM opens)
