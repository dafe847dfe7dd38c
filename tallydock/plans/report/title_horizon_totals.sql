WITH aged AS (
    SELECT *, 52 * (left(week_id::VARCHAR, 4)::INTEGER - release_year) + week_id % 100 - release_week % 100 AS age
    FROM ${weekly_title_sales}
    WHERE title IS NOT NULL
)
SELECT title,
       sum(CASE WHEN age BETWEEN 0 AND 8 THEN est_volume ELSE 0 END) AS est_volume_8w,
       sum(CASE WHEN age BETWEEN 0 AND 8 THEN vod_volume ELSE 0 END) AS vod_volume_8w,
       sum(CASE WHEN age BETWEEN 0 AND 8 THEN est_value ELSE 0 END) AS est_value_8w,
       sum(CASE WHEN age BETWEEN 0 AND 8 THEN vod_value ELSE 0 END) AS vod_value_8w,
       sum(CASE WHEN age BETWEEN 0 AND 26 THEN est_volume ELSE 0 END) AS est_volume_26w,
       sum(CASE WHEN age BETWEEN 0 AND 26 THEN vod_volume ELSE 0 END) AS vod_volume_26w,
       sum(CASE WHEN age BETWEEN 0 AND 26 THEN est_value ELSE 0 END) AS est_value_26w,
       sum(CASE WHEN age BETWEEN 0 AND 26 THEN vod_value ELSE 0 END) AS vod_value_26w,
       sum(CASE WHEN age BETWEEN 0 AND 52 THEN est_volume ELSE 0 END) AS est_volume_52w,
       sum(CASE WHEN age BETWEEN 0 AND 52 THEN vod_volume ELSE 0 END) AS vod_volume_52w,
       sum(CASE WHEN age BETWEEN 0 AND 52 THEN est_value ELSE 0 END) AS est_value_52w,
       sum(CASE WHEN age BETWEEN 0 AND 52 THEN vod_value ELSE 0 END) AS vod_value_52w
FROM aged
GROUP BY title
