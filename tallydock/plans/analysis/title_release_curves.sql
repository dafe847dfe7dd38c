WITH points AS (
    SELECT * FROM ${title_volume_by_age} WHERE age BETWEEN 0 AND 52
), ages AS (
    SELECT title, channel, unnest(range(max(age) + 1))::INTEGER AS age FROM points GROUP BY title, channel
), curves AS (
    SELECT title, channel, age AS age_weeks, coalesce(volume, 0) AS sales_volume,
           sum(coalesce(volume, 0)) OVER (PARTITION BY title, channel ORDER BY age) AS cumulative_volume,
           sum(coalesce(volume, 0)) OVER (PARTITION BY title, channel) AS final_volume
    FROM ages LEFT JOIN points USING (title, channel, age)
)
SELECT * EXCLUDE (final_volume), 100 * cumulative_volume::DOUBLE / nullif(final_volume, 0) AS cumulative_share
FROM curves
