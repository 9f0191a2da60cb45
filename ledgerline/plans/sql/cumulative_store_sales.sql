-- Running units and revenue per store through the period.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), daily AS (
  SELECT Store_ID, d AS Date, CAST(SUM(Quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE Store_ID IS NOT NULL AND d IS NOT NULL GROUP BY ALL
)
SELECT Store_ID, Date, units, revenue,
       CAST(COALESCE(SUM(units) OVER w, 0) AS BIGINT) AS cum_units,
       CAST(COALESCE(SUM(revenue) OVER w, 0) AS DECIMAL(38,2)) AS cum_revenue
FROM daily
WINDOW w AS (PARTITION BY Store_ID ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
