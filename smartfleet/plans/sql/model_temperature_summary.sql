-- Count, mean, sample deviation, min and max of present temperatures per model.
SELECT model, count(*) AS readings, avg(temperature) AS mean_temperature,
       stddev_samp(temperature) AS stddev_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM drive_days
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY ALL
