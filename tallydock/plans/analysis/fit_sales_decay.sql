SELECT title, channel, count(*)::INTEGER AS point_count,
       exp(regr_intercept(ln(volume), age)) AS opening_volume,
       exp(regr_slope(ln(volume), age)) AS weekly_retention
FROM ${title_volume_by_age}
WHERE age BETWEEN 0 AND 26 AND volume > 0
GROUP BY title, channel
HAVING count(*) >= 3
