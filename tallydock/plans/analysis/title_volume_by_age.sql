SELECT title, channel,
       52 * (week_id // 10000 - release_week // 10000) + week_id % 100 - release_week % 100 AS age,
       coalesce(sum(sales_volume), 0) AS volume
FROM video_facts JOIN video_products USING (product_id) JOIN calendar_days USING (day_id)
WHERE country_id = 1 AND title IS NOT NULL AND channel IN ('EST', 'VOD')
  AND release_week BETWEEN 10000000 AND 99999999
GROUP BY ALL
