-- Smallest set of top-revenue products reaching 80 percent of revenue.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), p AS (
  SELECT Product_ID, CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue
  FROM s WHERE Product_ID IS NOT NULL GROUP BY Product_ID HAVING SUM(rev) > 0
), r AS (
  SELECT Product_ID, revenue,
         CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank,
         CAST(SUM(revenue) OVER w AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS cum_share,
         CAST(SUM(revenue) OVER w - revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS before_share
  FROM p
  WINDOW w AS (ORDER BY revenue DESC, Product_ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT rank, Product_ID, revenue, cum_share FROM r WHERE before_share < 0.8
