SELECT o.id AS open_id, o.date AS open_date, o.receipt_id, r.date AS receipt_date,
       r.brand_id, r.trans_amt, r.email_address
FROM opens o JOIN receipts r ON o.receipt_id = r.id
