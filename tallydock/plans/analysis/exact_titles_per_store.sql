SELECT source_id, week_id, count(*) AS fact_count, count(DISTINCT title) AS title_count
FROM video_facts JOIN video_products USING (product_id) JOIN calendar_days USING (day_id)
WHERE source_id IS NOT NULL AND sales_volume > 0 AND title IS NOT NULL
GROUP BY GROUPING SETS ((source_id, week_id), (source_id))
