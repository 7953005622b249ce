SELECT brand_id, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE n_opens > 0) AS BIGINT) AS opened_receipts,
       CAST(count(*) FILTER (WHERE n_opens > 0) AS DOUBLE) / count(*) AS open_rate,
       CAST(sum(n_opens) AS BIGINT) AS opens
FROM (SELECT r.id, r.brand_id, count(o.receipt_id) AS n_opens
      FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
      GROUP BY r.id, r.brand_id) AS per_receipt
GROUP BY brand_id
