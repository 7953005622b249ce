SELECT client, user_agent, CAST(count(*) AS BIGINT) AS opens
FROM (SELECT CASE WHEN json_valid(headers) AND json_type(headers) = 'OBJECT'
                       AND json_type(headers, '$.client') = 'VARCHAR'
                  THEN json_extract_string(headers, '$.client') END AS client,
             CASE WHEN json_valid(headers) AND json_type(headers) = 'OBJECT'
                       AND json_type(headers, '$.user_agent') = 'VARCHAR'
                  THEN json_extract_string(headers, '$.user_agent') END AS user_agent
      FROM opens) AS fields
GROUP BY client, user_agent
