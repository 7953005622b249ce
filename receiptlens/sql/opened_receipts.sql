SELECT * FROM receipts WHERE id IN (SELECT receipt_id FROM opens)
