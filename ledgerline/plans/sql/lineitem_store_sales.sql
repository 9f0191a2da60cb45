-- Records, units and revenue per store.
WITH s AS (
  SELECT printf('%03d', l_suppkey) AS Store_ID,
         printf('P%05d', l_partkey) AS Product_ID,
         CAST(l_shipdate AS DATE) AS d,
         CAST(l_quantity AS BIGINT) AS Quantity,
         CAST(CAST(l_quantity AS BIGINT) AS DECIMAL(20,0)) * CAST(l_extendedprice AS DECIMAL(12,2)) AS rev
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL AND l_shipdate IS NOT NULL
)
SELECT Store_ID, COUNT(*) AS records, CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
FROM s WHERE Store_ID IS NOT NULL GROUP BY Store_ID
