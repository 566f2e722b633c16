-- Failure rows per day and vault.
SELECT ((epoch_ms(event_time) // 86400000) + 1) * 86400000 AS ts, vault_id, count(*) AS failures
FROM drive_days
WHERE failure = 1 AND vault_id IS NOT NULL
GROUP BY ALL
