-- Price range, mean price and quantity-weighted price per product.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
)
SELECT Product_ID, COUNT(*) AS records, MIN(Price) AS min_price, MAX(Price) AS max_price, AVG(Price) AS avg_price,
       CASE WHEN SUM(Quantity) <> 0 THEN CAST(SUM(rev) AS DOUBLE) / CAST(SUM(Quantity) AS DOUBLE) END AS weighted_price
FROM s WHERE Product_ID IS NOT NULL AND Price IS NOT NULL GROUP BY Product_ID
