-- Per day and vault, the failed serials of each model in seq order, models in code-point order.
WITH ev AS (
    SELECT ((epoch_ms(event_time) // 86400000) + 1) * 86400000 AS ts, vault_id, model, seq, serial_number
    FROM drive_days
    WHERE failure = 1 AND vault_id IS NOT NULL
),
per_model AS (
    SELECT ts, vault_id, model, list(serial_number ORDER BY seq) AS serials FROM ev GROUP BY ALL
)
SELECT ts, vault_id, list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
FROM per_model
GROUP BY ALL
