WITH sales AS (
    SELECT p.title, p.distributor, p.nationality, p.release_week, p.channel, c.week_id,
           f.sales_volume, f.sales_value,
           CAST(left(CAST(p.release_week AS VARCHAR), 4) AS INTEGER) AS release_year,
           CASE WHEN p.distributor <> 'HELIOR' THEN 'ALL'
                WHEN s.source_name ILIKE '%CANAL%' THEN 'CanalVOD'
                ELSE s.source_name END AS store
    FROM video_facts f
    JOIN video_products p USING (product_id)
    JOIN video_sources s USING (source_id)
    JOIN calendar_days c USING (day_id)
    WHERE f.country_id = 1 AND f.day_id >= 20210101 AND c.week_id > 20210101
      AND p.display_category = 'Film' AND p.channel IN ('EST', 'VOD') AND release_year >= 2021
      AND ${is_covered_store}
), sums AS (
    SELECT title, distributor, store, nationality, release_year, week_id, release_week,
           sum(CASE WHEN channel = 'EST' THEN sales_volume ELSE 0 END) AS est_volume,
           sum(CASE WHEN channel = 'VOD' THEN sales_volume ELSE 0 END) AS vod_volume,
           sum(CASE WHEN channel = 'EST' THEN sales_value ELSE 0 END) AS est_value,
           sum(CASE WHEN channel = 'VOD' THEN sales_value ELSE 0 END) AS vod_value
    FROM sales
    GROUP BY ALL
)
SELECT *,
       coalesce(100 * est_volume::DOUBLE / nullif(est_volume + vod_volume, 0), 0) AS est_volume_share,
       coalesce(100 * vod_volume::DOUBLE / nullif(est_volume + vod_volume, 0), 0) AS vod_volume_share,
       coalesce(100 * est_value::DOUBLE / nullif(est_value + vod_value, 0), 0) AS est_value_share,
       coalesce(100 * vod_value::DOUBLE / nullif(est_value + vod_value, 0), 0) AS vod_value_share
FROM sums
