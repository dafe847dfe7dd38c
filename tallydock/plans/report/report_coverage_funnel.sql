SELECT f.source_id,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN s.source_id IS NULL THEN 'unknown_source'
            WHEN c.day_id IS NULL THEN 'unknown_day'
            WHEN (p.channel IN ('EST', 'VOD')) IS NOT TRUE THEN 'channel'
            WHEN p.display_category IS DISTINCT FROM 'Film' THEN 'category'
            WHEN f.country_id IS DISTINCT FROM 1 THEN 'country'
            WHEN NOT (f.day_id >= 20210101 AND c.week_id > 20210101) THEN 'period'
            WHEN (left(p.release_week::VARCHAR, 4)::INTEGER >= 2021) IS NOT TRUE THEN 'release'
            WHEN NOT ${is_covered_store} THEN 'coverage'
            ELSE 'reported' END AS outcome,
       count(*) AS fact_count,
       coalesce(sum(f.sales_volume), 0) AS sales_volume,
       coalesce(sum(f.sales_value), 0) AS sales_value
FROM video_facts f
LEFT JOIN video_products p ON p.product_id = f.product_id
LEFT JOIN video_sources s ON s.source_id = f.source_id
LEFT JOIN calendar_days c ON c.day_id = f.day_id
GROUP BY ALL
