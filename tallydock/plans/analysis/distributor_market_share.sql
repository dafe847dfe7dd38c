WITH revenue AS (
    SELECT week_id, distributor, count(DISTINCT title) AS title_count,
           sum(coalesce(est_value, 0)) AS purchases,
           sum(coalesce(est_value, 0) + coalesce(vod_value, 0)) AS sales_value
    FROM ${weekly_title_sales}
    GROUP BY ALL
)
SELECT week_id, distributor, title_count, sales_value,
       coalesce(100 * sales_value::DOUBLE / nullif(sum(sales_value) OVER (PARTITION BY week_id), 0), 0) AS market_share,
       coalesce(100 * purchases::DOUBLE / nullif(sales_value, 0), 0) AS est_share
FROM revenue
