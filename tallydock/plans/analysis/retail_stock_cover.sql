SELECT regexp_replace(o.source_name, '_STOCK$', '') AS source_name, o.outlet_code, f.product_id, f.day_id,
       sum(f.sales_volume) AS sales_volume, sum(f.stock_volume) AS stock_volume,
       CASE WHEN sum(f.sales_volume) > 0 THEN sum(f.stock_volume)::DOUBLE / sum(f.sales_volume) END AS months_of_cover
FROM retail_facts f JOIN retail_outlets o USING (outlet_id)
WHERE f.day_id IS NOT NULL AND f.product_id IS NOT NULL
GROUP BY 1, 2, 3, 4
