-- Newest whole stored row per traceId (null traceIds are one key).
SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, p_dt, p_hh, etl_cre_dtm
FROM stored_logs
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY traceId
  ORDER BY etl_cre_dtm DESC NULLS LAST, traceId DESC NULLS LAST, clientIp DESC NULLS LAST, time DESC NULLS LAST,
           path DESC NULLS LAST, method DESC NULLS LAST, request DESC NULLS LAST, response DESC NULLS LAST,
           statusCode DESC NULLS LAST, elapsedTimeMillis DESC NULLS LAST, p_dt DESC NULLS LAST, p_hh DESC NULLS LAST) = 1
