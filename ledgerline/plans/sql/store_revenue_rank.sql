-- Stores ranked by revenue within each month with their share of the month.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), m AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS month, Store_ID, CAST(COALESCE(SUM(rev), 0) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE Store_ID IS NOT NULL AND d IS NOT NULL GROUP BY ALL
)
SELECT month, Store_ID, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS dense_rank,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM m
