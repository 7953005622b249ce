, named AS (
  SELECT id AS open_id, receipt_id,
    CASE WHEN json_valid(headers) AND json_type(headers) = 'OBJECT' AND json_type(headers, '$.client') = 'VARCHAR'
         THEN json_extract_string(headers, '$.client') END AS client
  FROM opens
),
judged AS (
  SELECT receipt_id, 2 * count(*) FILTER (client = 'proxy') > count(*) AS mostly
  FROM named WHERE client IS NOT NULL AND receipt_id IS NOT NULL GROUP BY receipt_id
)
SELECT open_id, n.receipt_id,
  CASE WHEN client IS NOT NULL THEN client = 'proxy' ELSE coalesce(mostly, false) END AS automatic,
  CASE WHEN client IS NOT NULL THEN 'client' WHEN mostly IS NOT NULL THEN 'receipt' ELSE 'none' END AS basis
FROM named n LEFT JOIN judged j ON n.receipt_id = j.receipt_id
