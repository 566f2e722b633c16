-- Per counter: how often a rise, and how often any report, comes at most 7 days before a failure.
WITH reports AS (
  SELECT * FROM drive_days
  QUALIFY row_number() OVER (PARTITION BY serial_number, event_time ORDER BY seq) = 1
), counters AS (
  SELECT serial_number, event_time, counter, value
  FROM (SELECT * EXCLUDE (seq, shard, model, failure, vault_id) FROM reports)
  UNPIVOT INCLUDE NULLS (value FOR counter IN (* EXCLUDE (serial_number, event_time)))
), pairs AS (
  SELECT *, lag(value) OVER (PARTITION BY serial_number, counter ORDER BY event_time) AS before FROM counters
), soon AS (
  SELECT DISTINCT r.serial_number, r.event_time
  FROM reports r JOIN drive_days f ON f.serial_number = r.serial_number AND f.failure = 1
   AND f.event_time > r.event_time AND f.event_time <= r.event_time + INTERVAL 7 DAY
), marked AS (
  SELECT counter, isfinite(value) AND isfinite(before) AS compared, value > before AS rise, s.serial_number IS NOT NULL AS failing
  FROM pairs LEFT JOIN soon s USING (serial_number, event_time)
), counted AS (
  SELECT counter, count(*) FILTER (compared) AS compared, count(*) FILTER (compared AND failing) AS compared_before_failure,
         count(*) FILTER (compared AND rise) AS rises, count(*) FILTER (compared AND rise AND failing) AS rises_before_failure
  FROM marked GROUP BY counter
)
SELECT *, (rises_before_failure / nullif(rises, 0)) / nullif(compared_before_failure / nullif(compared, 0), 0) AS lift
FROM counted
