SELECT email_domain, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE n_opens > 0) AS BIGINT) AS opened_receipts,
       CAST(count(*) FILTER (WHERE n_opens > 0) AS DOUBLE) / count(*) AS open_rate,
       CAST(sum(n_opens) AS BIGINT) AS opens
FROM (SELECT r.id,
             CASE
               WHEN r.email_address IS NULL THEN NULL
               WHEN position('>' IN r.email_address) > 0 THEN
                 CASE WHEN position('>' IN r.email_address) - position('@' IN r.email_address) - 1 > 0
                      THEN substring(r.email_address, position('@' IN r.email_address) + 1,
                                     position('>' IN r.email_address) - position('@' IN r.email_address) - 1)
                      ELSE '' END
               ELSE substring(r.email_address, position('@' IN r.email_address) + 1)
             END AS email_domain,
             count(o.receipt_id) AS n_opens
      FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
      GROUP BY r.id, r.email_address) AS per_receipt
GROUP BY email_domain
