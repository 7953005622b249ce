SELECT id, date, receipt_id, 'null_receipt_id' AS reason FROM opens WHERE receipt_id IS NULL
UNION ALL
SELECT o.id, o.date, o.receipt_id, 'unknown_receipt' AS reason
FROM opens o
WHERE o.receipt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.id = o.receipt_id)
