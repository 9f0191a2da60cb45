-- The log table after every scheduled load.
WITH lines AS (
  SELECT dt, hh, file_name, line_no, line,
         COALESCE(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM log_lines
  WHERE regexp_full_match(file_name, 'log-.*\.json') AND NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*')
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
), batches AS (
  SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, r.dt AS p_dt, r.hh AS p_hh, i.loaded_at AS etl_cre_dtm, i.run_id AS run
  FROM recs r JOIN ingest_runs i ON i.base_dt = r.dt AND i.p_hh = r.hh
), candidates AS (
  SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, p_dt, p_hh, etl_cre_dtm, 0 AS run FROM stored_logs
  UNION ALL
  SELECT * FROM batches
), final AS (
  SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, p_dt, p_hh, etl_cre_dtm FROM candidates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY traceId
    ORDER BY etl_cre_dtm DESC NULLS LAST, run DESC, traceId DESC NULLS LAST, clientIp DESC NULLS LAST, time DESC NULLS LAST, path DESC NULLS LAST, method DESC NULLS LAST, request DESC NULLS LAST, response DESC NULLS LAST, statusCode DESC NULLS LAST, elapsedTimeMillis DESC NULLS LAST, p_dt DESC NULLS LAST, p_hh DESC NULLS LAST) = 1
)
SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, p_dt, p_hh, etl_cre_dtm FROM final
