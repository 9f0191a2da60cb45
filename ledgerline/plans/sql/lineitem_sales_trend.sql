-- Daily units and revenue, change since the previous selling day, trailing 7-day units.
WITH s AS (
  SELECT printf('%03d', l_suppkey) AS Store_ID,
         printf('P%05d', l_partkey) AS Product_ID,
         CAST(l_shipdate AS DATE) AS d,
         CAST(l_quantity AS BIGINT) AS Quantity,
         CAST(CAST(l_quantity AS BIGINT) AS DECIMAL(20,0)) * CAST(l_extendedprice AS DECIMAL(12,2)) AS rev
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
), daily AS (
  SELECT d AS Date, CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE d IS NOT NULL GROUP BY d
)
SELECT Date, units, revenue,
       units - LAG(units) OVER (ORDER BY Date) AS units_change,
       CAST(SUM(units) OVER (ORDER BY Date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM daily
