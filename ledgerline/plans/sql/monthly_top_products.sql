-- The three best-selling products of each month.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), m AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, Product_ID,
         CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE Product_ID IS NOT NULL AND d IS NOT NULL GROUP BY ALL
)
SELECT month, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, Product_ID) AS INTEGER) AS rank,
       Product_ID, units, revenue
FROM m QUALIFY rank <= 3
