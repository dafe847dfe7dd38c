WITH weeks AS (
    SELECT week_id, lag(week_id) OVER (ORDER BY week_id) AS previous_week_id
    FROM (SELECT DISTINCT week_id FROM calendar_days)
), sales AS (
    SELECT week_id, channel, title,
           coalesce(sum(sales_volume), 0) AS sales_volume, coalesce(sum(sales_value), 0) AS sales_value
    FROM video_facts JOIN video_products USING (product_id) JOIN calendar_days USING (day_id)
    WHERE country_id = 1 AND title IS NOT NULL AND display_category = 'Film' AND channel IN ('EST', 'VOD')
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_id, channel ORDER BY sales_value DESC, title)::INTEGER AS place
    FROM sales
)
SELECT now.week_id, now.channel, now.place AS chart_position, now.title, now.sales_volume, now.sales_value,
       earlier.place AS previous_position
FROM ranked now
JOIN weeks ON weeks.week_id = now.week_id
LEFT JOIN ranked earlier
       ON earlier.week_id = weeks.previous_week_id AND earlier.channel = now.channel AND earlier.title = now.title
WHERE now.place <= 10
