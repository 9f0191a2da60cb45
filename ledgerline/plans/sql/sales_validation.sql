-- Every sales record with its first failing rule.
SELECT Date, Price, Product_ID, Quantity, Store_ID,
  CASE WHEN Date IS NULL OR Price IS NULL OR Product_ID IS NULL OR Quantity IS NULL OR Store_ID IS NULL THEN 'missing_field'
       WHEN NOT regexp_full_match(Store_ID, '[0-9]{3}') THEN 'bad_store'
       WHEN NOT regexp_full_match(Product_ID, '[A-Z][0-9]+') THEN 'bad_product'
       WHEN NOT regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(Date AS DATE) IS NULL THEN 'bad_date'
       WHEN Quantity <= 0 THEN 'bad_quantity'
       WHEN Price <= 0 THEN 'bad_price'
  END AS reason
FROM sales_records
