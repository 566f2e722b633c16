-- The ten vaults with most failures per day, ties by vault id.
WITH per_vault AS (
    SELECT ((epoch_ms(event_time) // 86400000) + 1) * 86400000 AS ts, vault_id, count(*) AS failures
    FROM drive_days
    WHERE failure = 1 AND vault_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT ts, rank::INTEGER AS rank, vault_id, failures FROM ranked WHERE rank <= 10
