-- Each product's share of its store's revenue.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), p AS (
  SELECT Store_ID, Product_ID, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE Store_ID IS NOT NULL AND Product_ID IS NOT NULL GROUP BY ALL
)
SELECT Store_ID, Product_ID, revenue, store_revenue,
       CASE WHEN store_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(store_revenue AS DOUBLE) END AS share
FROM (SELECT *, CAST(SUM(revenue) OVER (PARTITION BY Store_ID) AS DECIMAL(38,2)) AS store_revenue FROM p)
