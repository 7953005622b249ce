SELECT opens, CAST(count(*) AS BIGINT) AS receipts
FROM (SELECT r.id, count(DISTINCT o.id) AS opens
      FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
      GROUP BY r.id) AS per_receipt
GROUP BY opens
