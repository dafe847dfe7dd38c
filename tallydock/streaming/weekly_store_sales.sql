WITH sums AS (
    SELECT source_id, week_id, count(*) AS fact_count,
           coalesce(sum(sales_volume) FILTER (channel = 'EST'), 0) AS est_volume,
           coalesce(sum(sales_volume) FILTER (channel = 'VOD'), 0) AS vod_volume,
           coalesce(sum(sales_value) FILTER (channel = 'EST'), 0) AS est_value,
           coalesce(sum(sales_value) FILTER (channel = 'VOD'), 0) AS vod_value
    FROM video_facts
    JOIN video_products USING (product_id)
    JOIN video_sources USING (source_id)
    JOIN calendar_days USING (day_id)
    WHERE country_id = 1 AND channel IN ('EST', 'VOD')
    GROUP BY ALL
)
SELECT *, coalesce(100 * est_value::DOUBLE / nullif(est_value + vod_value, 0), 0) AS est_value_share
FROM sums
