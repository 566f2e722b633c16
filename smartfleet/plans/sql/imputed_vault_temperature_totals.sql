-- Imputed temperature statistics per vault 1000-1020 over the whole span.
WITH RECURSIVE readings AS (
    SELECT seq, shard, vault_id,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS x,
           row_number() OVER (PARTITION BY shard ORDER BY seq) AS rn
    FROM drive_days
    WHERE vault_id IS NOT NULL
),
walk(shard, rn, s, v) AS (
    SELECT shard, rn, CASE WHEN x IS NULL THEN 0.0 ELSE printf('%.3f', x / 2.0)::DOUBLE END, coalesce(x, 0.0)
    FROM readings WHERE rn = 1
    UNION ALL
    SELECT r.shard, r.rn, CASE WHEN r.x IS NULL THEN w.s ELSE printf('%.3f', (r.x + w.s) / 2.0)::DOUBLE END, coalesce(r.x, w.s)
    FROM walk w JOIN readings r ON r.shard = w.shard AND r.rn = w.rn + 1
)
SELECT r.vault_id,
       count(*) AS count,
       printf('%.3f', sum(CAST(w.v AS DECIMAL(38,10)))::VARCHAR::DOUBLE / count(*))::DOUBLE AS mean_s194,
       printf('%.3f', coalesce(stddev_samp(w.v), 0.0))::DOUBLE AS stddev_s194
FROM readings r JOIN walk w USING (shard, rn)
WHERE r.vault_id BETWEEN 1000 AND 1020
GROUP BY ALL
