SELECT CAST(avg(open_count) AS DOUBLE) AS avg_opens
FROM (SELECT r.id, count(DISTINCT o.id) AS open_count
      FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
      GROUP BY r.id) AS per_receipt
