-- Failure events against distinct failed disks per window length, window and vault.
WITH windows(w, o) AS (VALUES (1, 0), (3, 0), (23, 13))
SELECT w AS window_days,
       ((epoch_ms(event_time) // 86400000 - o) // w * w + o + w) * 86400000 AS ts,
       vault_id,
       count(*) AS failure_events,
       count(DISTINCT serial_number) AS failed_disks
FROM drive_days, windows
WHERE failure = 1 AND vault_id IS NOT NULL
GROUP BY ALL
