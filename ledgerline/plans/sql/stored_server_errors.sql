-- Stored rows with status '500', without the batch folder columns.
SELECT traceId, clientIp, time, path, method, request, response, statusCode, elapsedTimeMillis, etl_cre_dtm
FROM stored_logs WHERE statusCode = '500'
