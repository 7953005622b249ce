SELECT id, date, brand_id, trans_amt, email_address, src_file, src_row, CAST(rnk AS BIGINT) AS row_num
FROM receipt_ranked WHERE rnk > 0
