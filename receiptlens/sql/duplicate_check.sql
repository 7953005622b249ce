SELECT family, input_rows, current_rows, input_rows - current_rows AS history_rows, repeated_ids,
       input_rows > current_rows AS has_history
FROM (SELECT 'receipt' AS family, CAST(sum(n) AS BIGINT) AS input_rows, CAST(count(*) AS BIGINT) AS current_rows,
             CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids
      FROM (SELECT id, count(*) AS n FROM receipt_events GROUP BY id)
      UNION ALL
      SELECT 'open', CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE n > 1) AS BIGINT)
      FROM (SELECT id, count(*) AS n FROM open_events GROUP BY id))
