-- Days without a sale strictly between each store's first and last selling day.
WITH s AS (
  SELECT *,
         CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(Date AS DATE) END AS d,
         CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(12,2)) AS rev
  FROM sales_records
), days AS (
  SELECT DISTINCT Store_ID, d FROM s WHERE Store_ID IS NOT NULL AND d IS NOT NULL
), spans AS (
  SELECT Store_ID, MIN(d) AS first, MAX(d) AS last FROM days GROUP BY Store_ID
), cal AS (
  SELECT Store_ID, CAST(first + INTERVAL (k) DAY AS DATE) AS d
  FROM spans, LATERAL (SELECT UNNEST(range(1, CAST(last - first AS BIGINT))) AS k)
), missing AS (
  SELECT c.Store_ID, c.d FROM cal c ANTI JOIN days USING (Store_ID, d)
), runs AS (
  SELECT Store_ID, d, d - CAST(ROW_NUMBER() OVER (PARTITION BY Store_ID ORDER BY d) AS INTEGER) AS run FROM missing
)
SELECT Store_ID, d AS missing_date, CAST(COUNT(*) OVER (PARTITION BY Store_ID, run) AS INTEGER) AS gap_length FROM runs
