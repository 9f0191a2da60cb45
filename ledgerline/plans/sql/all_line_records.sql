-- Every non-blank line under the fixed nine-field log schema.
WITH lines AS (
  SELECT dt, hh, file_name, line_no, line,
         COALESCE(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM log_lines
  WHERE NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*')
), recs AS (
  SELECT dt, hh, file_name, line_no,
         CASE WHEN obj THEN json_extract_string(line, '$.traceId') END AS traceId,
         CASE WHEN obj THEN json_extract_string(line, '$.clientIp') END AS clientIp,
         CASE WHEN obj THEN json_extract_string(line, '$.time') END AS time,
         CASE WHEN obj THEN json_extract_string(line, '$.path') END AS path,
         CASE WHEN obj THEN json_extract_string(line, '$.method') END AS method,
         CASE WHEN obj THEN json_extract_string(line, '$.request') END AS request,
         CASE WHEN obj THEN json_extract_string(line, '$.response') END AS response,
         CASE WHEN obj THEN json_extract_string(line, '$.statusCode') END AS statusCode,
         CASE WHEN obj AND json_type(line, '$.elapsedTimeMillis') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.elapsedTimeMillis') AS INTEGER) END AS elapsedTimeMillis
  FROM lines
)
SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis FROM recs
