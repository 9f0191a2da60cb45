-- Units and revenue per store, product and day.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
)
SELECT Store_ID, Product_ID, d AS Date,
       CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
FROM s
WHERE Store_ID IS NOT NULL AND Product_ID IS NOT NULL AND d IS NOT NULL
GROUP BY Store_ID, Product_ID, d
