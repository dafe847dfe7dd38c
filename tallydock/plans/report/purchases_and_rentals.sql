SELECT fact_id, title, channel, source_name, week_id, sales_volume, sales_value
FROM video_facts
JOIN video_products USING (product_id)
JOIN video_sources USING (source_id)
JOIN calendar_days USING (day_id)
WHERE channel IN ('EST', 'VOD')
