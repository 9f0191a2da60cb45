-- Average units per selling day for each store and weekday.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
)
SELECT Store_ID, CAST(isodow(d) AS INTEGER) AS weekday, COUNT(DISTINCT d) AS selling_days,
       CAST(SUM(Quantity) AS BIGINT) AS units,
       CAST(SUM(Quantity) AS DOUBLE) / COUNT(DISTINCT d) AS avg_units
FROM s WHERE Store_ID IS NOT NULL AND d IS NOT NULL GROUP BY ALL
