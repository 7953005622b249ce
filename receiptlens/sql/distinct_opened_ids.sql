SELECT DISTINCT receipt_id FROM opens
