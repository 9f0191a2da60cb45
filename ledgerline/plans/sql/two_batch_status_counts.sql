-- Status counts after merging two overlapping batches of event logs.
WITH loads AS (
  SELECT CAST(event_id AS VARCHAR) AS traceId, CASE WHEN event_type = 'error' THEN '500' ELSE '201' END AS statusCode, 1 AS v
  FROM events WHERE event_id % 3 <> 0
  UNION ALL
  SELECT CAST(event_id AS VARCHAR), '200', 2 FROM events WHERE event_id % 2 = 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY traceId ORDER BY v DESC, statusCode DESC) AS rn FROM loads
)
SELECT statusCode, COUNT(*) AS n FROM ranked WHERE rn = 1 GROUP BY statusCode
