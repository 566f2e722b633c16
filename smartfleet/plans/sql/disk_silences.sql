-- Runs of three or more days without a report of a disk that had not failed, with those of its vault that began the same day.
WITH last_rows AS (
  SELECT serial_number, event_time::DATE AS day, vault_id, model FROM drive_days
  QUALIFY row_number() OVER (PARTITION BY serial_number, event_time::DATE ORDER BY event_time DESC, seq DESC) = 1
), first_failures AS (
  SELECT serial_number, min(event_time::DATE) AS failed_on FROM drive_days WHERE failure = 1 GROUP BY serial_number
), gaps AS (
  SELECT *, lead(day) OVER (PARTITION BY serial_number ORDER BY day) AS next_day FROM last_rows
), silences AS (
  SELECT serial_number, day + 1 AS silent_from,
         (coalesce(next_day, (SELECT max(event_time::DATE) + 1 FROM drive_days)) - day - 1)::INTEGER AS days,
         next_day IS NOT NULL AS returned, vault_id, model
  FROM gaps LEFT JOIN first_failures USING (serial_number)
  WHERE failed_on IS NULL OR failed_on > day
)
SELECT serial_number, silent_from::DATE AS silent_from, days, returned, vault_id, model, count(*) OVER (PARTITION BY vault_id, silent_from) AS vault_silences
FROM silences WHERE days >= 3
