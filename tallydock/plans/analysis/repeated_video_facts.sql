SELECT min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
       product_id, source_id, day_id, country_id, sales_volume, sales_value,
       count(*) AS copies, ((count(*) - 1) * sales_value)::DECIMAL(38, 4) AS excess_value
FROM video_facts
GROUP BY product_id, source_id, day_id, country_id, sales_volume, sales_value
HAVING count(*) > 1
