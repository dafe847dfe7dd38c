WITH weeks AS (
    SELECT week_id, row_number() OVER (ORDER BY week_id) AS week_index
    FROM (SELECT DISTINCT week_id FROM calendar_days)
), active AS (
    SELECT DISTINCT source_id, country_id, week_id
    FROM video_facts JOIN video_sources USING (source_id) JOIN calendar_days USING (day_id)
    WHERE country_id IS NOT NULL
), expected AS (
    SELECT source_id, country_id, week_id, week_index
    FROM (SELECT source_id, country_id, min(week_id) AS low, max(week_id) AS high FROM active GROUP BY ALL)
    JOIN weeks ON week_id BETWEEN low AND high
), missing AS (
    SELECT *, week_index - row_number() OVER (PARTITION BY source_id, country_id ORDER BY week_id) AS run
    FROM expected ANTI JOIN active USING (source_id, country_id, week_id)
)
SELECT source_id, country_id, min(week_id) AS first_week_id, max(week_id) AS last_week_id,
       count(*)::INTEGER AS week_count, source_name
FROM missing JOIN video_sources USING (source_id)
GROUP BY source_id, country_id, source_name, run
