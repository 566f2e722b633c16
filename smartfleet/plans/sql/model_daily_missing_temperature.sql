-- Share of reports without a usable temperature per model and UTC day.
SELECT model, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS reports,
       count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS missing,
       count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) / count(*) AS missing_share
FROM drive_days
GROUP BY ALL
