-- Top-ten vaults per window by distinct failed disks, for 1-, 3- and 23-day windows.
WITH windows(w, o) AS (VALUES (1, 0), (3, 0), (23, 13)),
per_vault AS (
    SELECT w, ((epoch_ms(event_time) // 86400000 - o) // w * w + o + w) * 86400000 AS ts, vault_id,
           count(DISTINCT serial_number) AS failed_disks, count(*) AS failure_events
    FROM drive_days, windows
    WHERE failure = 1 AND vault_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w, ts ORDER BY failed_disks DESC, vault_id) AS rank FROM per_vault
)
SELECT w AS window_days, ts, rank::INTEGER AS rank, vault_id, failed_disks, failure_events FROM ranked WHERE rank <= 10
