-- Per disk: first and last report, days reported, failure and vaults seen.
SELECT serial_number,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       count(DISTINCT event_time) AS days_reported,
       coalesce(bool_or(failure = 1), false) AS failed,
       min(event_time) FILTER (WHERE failure = 1) AS first_failure,
       count(DISTINCT vault_id) AS vaults
FROM drive_days
GROUP BY ALL
