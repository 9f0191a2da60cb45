-- The stored log table as it is.
SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, p_dt, p_hh, etl_cre_dtm
FROM stored_logs
