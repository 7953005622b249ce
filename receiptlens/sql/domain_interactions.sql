SELECT email_domain, CAST(count(*) AS BIGINT) AS interactions
FROM (SELECT CASE
               WHEN r.email_address IS NULL THEN NULL
               WHEN position('>' IN r.email_address) > 0 THEN
                 CASE WHEN position('>' IN r.email_address) - position('@' IN r.email_address) - 1 > 0
                      THEN substring(r.email_address, position('@' IN r.email_address) + 1,
                                     position('>' IN r.email_address) - position('@' IN r.email_address) - 1)
                      ELSE '' END
               ELSE substring(r.email_address, position('@' IN r.email_address) + 1)
             END AS email_domain
      FROM opens o JOIN receipts r ON o.receipt_id = r.id) AS paired
GROUP BY email_domain
ORDER BY interactions DESC, email_domain ASC NULLS LAST
