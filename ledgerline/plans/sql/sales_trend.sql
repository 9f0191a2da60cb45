-- Daily units and revenue, change since the previous selling day, trailing 7-day units.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), daily AS (
  SELECT d AS Date, CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE d IS NOT NULL GROUP BY d
)
SELECT Date, units, revenue,
       units - LAG(units) OVER (ORDER BY Date) AS units_change,
       CAST(SUM(units) OVER (ORDER BY Date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM daily
