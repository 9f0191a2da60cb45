-- Scheduled hour folders whose record volume departs from the 24 preceding hours.
WITH hours AS (
  SELECT DISTINCT base_dt AS dt, p_hh AS hh FROM ingest_runs
), counts AS (
  SELECT dt, hh, COUNT(*) AS records FROM log_lines
  WHERE regexp_full_match(file_name, 'log-.*\.json') AND NOT regexp_full_match(line, '[ \t\n\r\f\x0B]*')
  GROUP BY ALL
), per_hour AS (
  SELECT h.dt, h.hh, CAST(COALESCE(c.records, 0) AS BIGINT) AS records FROM hours h LEFT JOIN counts c USING (dt, hh)
), stats AS (
  SELECT dt, hh, records,
         CASE WHEN COUNT(*) OVER w >= 24 THEN AVG(records) OVER w END AS mean_24h,
         CASE WHEN COUNT(*) OVER w >= 24 THEN STDDEV_POP(records) OVER w END AS sd_24h
  FROM per_hour
  WINDOW w AS (ORDER BY dt, hh ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT dt, hh, records, mean_24h, sd_24h,
       CASE WHEN mean_24h IS NULL THEN false
            WHEN sd_24h > 0 THEN abs(records - mean_24h) > 3 * sd_24h
            ELSE records <> mean_24h END AS is_anomaly
FROM stats
