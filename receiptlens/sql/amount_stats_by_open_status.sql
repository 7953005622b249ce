SELECT s.opened,
       CAST(count(r.opened) AS BIGINT) AS receipts,
       CAST(count(r.trans_amt) AS BIGINT) AS amounts,
       CAST(avg(r.trans_amt) AS DOUBLE) AS trans_amt_avg,
       CAST(quantile_cont(r.trans_amt, 0.5) AS DOUBLE) AS trans_amt_median
FROM (VALUES (TRUE), (FALSE)) AS s(opened)
LEFT JOIN (SELECT trans_amt,
                  coalesce(id IN (SELECT receipt_id FROM opens WHERE receipt_id IS NOT NULL), FALSE) AS opened
           FROM receipts) AS r
  ON r.opened = s.opened
GROUP BY s.opened
