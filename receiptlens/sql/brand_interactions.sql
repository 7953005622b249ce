SELECT r.brand_id, CAST(count(*) AS BIGINT) AS interactions
FROM opens o JOIN receipts r ON o.receipt_id = r.id
GROUP BY r.brand_id
ORDER BY interactions DESC, r.brand_id ASC NULLS LAST
