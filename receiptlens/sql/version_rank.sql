SELECT 'receipt' AS family, src_file, src_row, id, CAST(rnk AS BIGINT) AS rank, CAST(versions AS BIGINT) AS versions
FROM receipt_ranked
UNION ALL
SELECT 'open' AS family, src_file, src_row, id, CAST(rnk AS BIGINT) AS rank, CAST(versions AS BIGINT) AS versions
FROM open_ranked
