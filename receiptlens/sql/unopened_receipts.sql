SELECT * FROM receipts WHERE id NOT IN (SELECT receipt_id FROM opens)
