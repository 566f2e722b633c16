-- Distinct disks of each model per vault and their share of the vault's disks.
WITH rows AS (SELECT vault_id, model, serial_number FROM drive_days WHERE vault_id IS NOT NULL),
per_vault AS (SELECT vault_id, count(DISTINCT serial_number) AS n FROM rows GROUP BY ALL)
SELECT r.vault_id, r.model, count(DISTINCT r.serial_number) AS disks,
       count(DISTINCT r.serial_number) / any_value(p.n) AS share
FROM rows r JOIN per_vault p USING (vault_id)
GROUP BY r.vault_id, r.model
