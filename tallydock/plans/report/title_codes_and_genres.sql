WITH codes AS (
    SELECT title, max(nullif(external_code, '')) AS code
    FROM video_products
    WHERE title IS NOT NULL
    GROUP BY title
), genres AS (
    SELECT DISTINCT coalesce(p.title, '') AS title, p.genre
    FROM video_products p
    JOIN video_facts f USING (product_id)
    JOIN calendar_days c USING (day_id)
    WHERE p.license_type <> '' AND f.source_id = 10 AND f.country_id = 1 AND f.day_id > 20210101
)
SELECT title, genre, CASE WHEN NOT regexp_full_match(code, '0+') THEN code END AS external_code
FROM codes LEFT JOIN genres USING (title)
