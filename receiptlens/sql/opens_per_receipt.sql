SELECT r.id, r.brand_id, CAST(count(DISTINCT o.id) AS BIGINT) AS opens
FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
GROUP BY r.id, r.brand_id
