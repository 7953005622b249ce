SELECT id, date, receipt_id, headers, src_file, src_row, CAST(rnk AS BIGINT) AS row_num
FROM open_ranked WHERE rnk > 0
