-- Each day's top-ten ranking as one row, vaults in rank order.
WITH ev AS (
    SELECT ((epoch_ms(event_time) // 86400000) + 1) * 86400000 AS ts, vault_id, model, seq, serial_number
    FROM drive_days
    WHERE failure = 1 AND vault_id IS NOT NULL
),
per_model AS (
    SELECT ts, vault_id, model, count(*) AS n, list(serial_number ORDER BY seq) AS serials FROM ev GROUP BY ALL
),
per_vault AS (
    SELECT ts, vault_id, sum(n)::BIGINT AS failures,
           list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT ts, list({'vault_id': vault_id, 'failures': failures, 'disks': disks} ORDER BY rank) AS ranking
FROM ranked WHERE rank <= 10
GROUP BY ts
