-- Every reading with missing temperatures filled per disk in seq order,
-- stepping through each shard with a recursive walk that carries the estimate.
WITH RECURSIVE readings AS (
    SELECT seq, shard, serial_number, event_time, vault_id,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS x,
           row_number() OVER (PARTITION BY serial_number ORDER BY seq) AS rn
    FROM drive_days
    WHERE vault_id IS NOT NULL
),
walk(serial_number, rn, s, v) AS (
    SELECT serial_number, rn,
           CASE WHEN x IS NULL THEN 0.0 ELSE printf('%.3f', x / 2.0)::DOUBLE END,
           coalesce(x, 0.0)
    FROM readings WHERE rn = 1
    UNION ALL
    SELECT r.serial_number, r.rn,
           CASE WHEN r.x IS NULL THEN w.s ELSE printf('%.3f', (r.x + w.s) / 2.0)::DOUBLE END,
           coalesce(r.x, w.s)
    FROM walk w JOIN readings r ON r.serial_number = w.serial_number AND r.rn = w.rn + 1
)
SELECT r.seq, r.shard, serial_number, r.event_time, r.vault_id, w.v AS temperature, r.x IS NULL AS imputed
FROM readings r JOIN walk w USING (serial_number, rn)
