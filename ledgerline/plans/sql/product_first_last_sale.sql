-- First and last sale, stores and selling days per product.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
)
SELECT Product_ID, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT Store_ID) AS stores, COUNT(DISTINCT d) AS selling_days
FROM s WHERE Product_ID IS NOT NULL GROUP BY Product_ID
