-- Top-ten failure rankings with failed disks for 1-, 3- and 23-day windows.
WITH windows(w, o) AS (VALUES (1, 0), (3, 0), (23, 13)),
ev AS (
    SELECT w, ((epoch_ms(event_time) // 86400000 - o) // w * w + o + w) * 86400000 AS ts,
           vault_id, model, seq, serial_number
    FROM drive_days, windows
    WHERE failure = 1 AND vault_id IS NOT NULL
),
per_model AS (
    SELECT w, ts, vault_id, model, count(*) AS n, list(serial_number ORDER BY seq) AS serials FROM ev GROUP BY ALL
),
per_vault AS (
    SELECT w, ts, vault_id, sum(n)::BIGINT AS failures,
           list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY w, ts ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT w AS window_days, ts, rank::INTEGER AS rank, vault_id, failures, disks FROM ranked WHERE rank <= 10
