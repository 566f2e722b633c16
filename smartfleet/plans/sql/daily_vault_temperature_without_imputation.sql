-- Daily count, mean and sample deviation of present temperatures per vault 1000-1020.
SELECT ((epoch_ms(event_time) // 86400000) + 1) * 86400000 AS ts,
       vault_id,
       count(*) AS count,
       printf('%.3f', sum(CAST(temperature AS DECIMAL(38,10)))::VARCHAR::DOUBLE / count(*))::DOUBLE AS mean_s194,
       printf('%.3f', coalesce(stddev_samp(temperature), 0.0))::DOUBLE AS stddev_s194
FROM drive_days
WHERE vault_id BETWEEN 1000 AND 1020 AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY ALL
