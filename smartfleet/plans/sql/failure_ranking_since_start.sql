-- Top-ten failure ranking over the whole span, with failed disks.
WITH per_model AS (
    SELECT vault_id, model, count(*) AS n, list(serial_number ORDER BY seq) AS serials
    FROM drive_days
    WHERE failure = 1 AND vault_id IS NOT NULL
    GROUP BY ALL
),
per_vault AS (
    SELECT vault_id, sum(n)::BIGINT AS failures,
           list({'model': model, 'serials': serials} ORDER BY model ASC NULLS FIRST) AS disks
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY failures DESC, vault_id) AS rank FROM per_vault
)
SELECT rank::INTEGER AS rank, vault_id, failures, disks FROM ranked WHERE rank <= 10
