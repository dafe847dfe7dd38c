SELECT row_number() OVER (
           ORDER BY title NULLS LAST, week_id, distributor, store NULLS LAST, nationality NULLS LAST,
                    release_week, genre NULLS LAST
       )::INTEGER AS line_no,
       *
FROM ${title_week_report}
QUALIFY line_no <= 1000
