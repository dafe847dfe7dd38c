WITH aged AS (
    SELECT product_id, release_week, coalesce(sales_volume, 0) AS volume,
           52 * (week_id // 10000 - release_week // 10000) + week_id % 100 - release_week % 100 AS age
    FROM video_facts JOIN video_products USING (product_id) JOIN calendar_days USING (day_id)
    WHERE release_week BETWEEN 10000000 AND 99999999
)
SELECT product_id, release_week,
       sum(volume) FILTER (age BETWEEN 0 AND 8) AS early_volume,
       sum(volume) FILTER (age BETWEEN 0 AND 52) AS first_year_volume
FROM aged
GROUP BY ALL
HAVING early_volume > 0
