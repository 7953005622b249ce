SELECT recipient, CAST(count(*) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE n_opens > 0) AS BIGINT) AS opened_receipts,
       CAST(sum(n_opens) AS BIGINT) AS opens
FROM (SELECT r.id,
             lower(CASE WHEN regexp_matches(r.email_address, '^((?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*")(?:[ \t]+(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*"))*)[ \t]*<((?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|"[^"\\]*(?:\\.[^"\\]*)*")@(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|\[[^\[\]\\]*\]))>$')
                        THEN regexp_extract(r.email_address, '^((?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*")(?:[ \t]+(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*"))*)[ \t]*<((?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|"[^"\\]*(?:\\.[^"\\]*)*")@(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|\[[^\[\]\\]*\]))>$', 2)
                        ELSE r.email_address END) AS recipient,
             count(o.receipt_id) AS n_opens
      FROM receipts r LEFT JOIN opens o ON o.receipt_id = r.id
      WHERE r.email_address IS NOT NULL
      GROUP BY r.id, r.email_address) AS per_receipt
GROUP BY recipient
