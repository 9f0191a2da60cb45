-- Delivered files with whether the hourly scan reads them, plus scheduled folders without files.
WITH runs AS (
  SELECT base_dt AS dt, p_hh AS hh, COUNT(*) AS runs FROM ingest_runs GROUP BY ALL
), files AS (
  SELECT dt, hh, file_name, regexp_full_match(file_name, 'log-.*\.json') AS matched, COUNT(*) AS lines
  FROM log_lines GROUP BY ALL
)
SELECT f.dt, f.hh, f.file_name, f.matched, f.lines, COALESCE(r.runs, 0) AS runs
FROM files f LEFT JOIN runs r USING (dt, hh)
UNION ALL
SELECT r.dt, r.hh, NULL, false, 0, r.runs
FROM runs r WHERE NOT EXISTS (SELECT 1 FROM log_lines l WHERE l.dt = r.dt AND l.hh = r.hh)
