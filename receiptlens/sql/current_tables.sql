-- Current receipts and opens from the raw tables, as DuckDB SQL.
-- Cleaning: missing-value tokens are NULL; dates in three accepted forms, offsets shifted to UTC;
-- the amount is the first digits-dot-digits run; the mailbox is the leftmost RFC 822 style match
-- in the first 998 characters.  Versions: newest date first, NULL dates last, then src_file, src_row.
WITH
receipt_rows AS (
  SELECT id,
    CASE
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S')
             - (CASE WHEN substr(date, 20, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(date, 21, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(date, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE)
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
        THEN try_strptime(date, '%m/%d/%Y %H:%M')
    END AS date,
    brand_id,
    TRY_CAST(NULLIF(regexp_extract(CASE WHEN trans_amt IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trans_amt END, '[0-9]+\.[0-9]+'), '') AS DOUBLE) AS trans_amt,
    NULLIF(regexp_extract(substr(CASE WHEN email_address IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE email_address END, 1, 998), '(?:(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*")(?:[ \t]+(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+|"[^"\\]*(?:\\.[^"\\]*)*"))*[ \t]*<(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|"[^"\\]*(?:\\.[^"\\]*)*")@(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|\[[^\[\]\\]*\])>|(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|"[^"\\]*(?:\\.[^"\\]*)*")@(?:[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+(?:\.[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+)*|\[[^\[\]\\]*\]))'), '') AS email_address,
    src_file, src_row
  FROM receipt_events
),
receipt_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, src_file, src_row) - 1 AS rnk,
    count(*) OVER (PARTITION BY id) AS versions
  FROM receipt_rows
),
receipts AS (
  SELECT id, date, brand_id, trans_amt, email_address, src_file, src_row FROM receipt_ranked WHERE rnk = 0
),
open_rows AS (
  SELECT id,
    CASE
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        THEN try_strptime(date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(substr(date, 1, 19), '%Y-%m-%dT%H:%M:%S')
             - (CASE WHEN substr(date, 20, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(date, 21, 2) AS INTEGER) * INTERVAL 1 HOUR + CAST(substr(date, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE)
      WHEN regexp_full_match(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE date END, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
        THEN try_strptime(date, '%m/%d/%Y %H:%M')
    END AS date,
    receipt_id,
    CASE WHEN headers IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE headers END AS headers,
    src_file, src_row
  FROM open_events
),
open_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY date DESC NULLS LAST, src_file, src_row) - 1 AS rnk,
    count(*) OVER (PARTITION BY id) AS versions
  FROM open_rows
),
opens AS (
  SELECT id, date, receipt_id, headers, src_file, src_row FROM open_ranked WHERE rnk = 0
)
