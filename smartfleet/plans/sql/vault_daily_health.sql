-- Per vault and UTC day: reports, distinct disks, failures, missing temperatures, mean temperature.
SELECT vault_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS reports,
       count(DISTINCT serial_number) AS disks,
       count(*) FILTER (WHERE failure = 1) AS failures,
       count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS temp_missing,
       avg(temperature) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS mean_temperature
FROM drive_days
WHERE vault_id IS NOT NULL
GROUP BY ALL
