-- Units and records per product of store '001'.
SELECT Product_ID, CAST(SUM(Quantity) AS BIGINT) AS units, COUNT(*) AS records
FROM sales_records WHERE Store_ID = '001' AND Product_ID IS NOT NULL GROUP BY Product_ID
