-- Rows per delivery shard and days behind the latest report delivered before them.
WITH per_seq AS (
    SELECT shard, seq, max(epoch_ms(event_time)) AS t, count(*) AS copies FROM drive_days GROUP BY ALL
),
prior AS (
    SELECT *, max(t) OVER (PARTITION BY shard ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM per_seq
)
SELECT shard,
       CASE WHEN pm IS NULL OR pm < t THEN 0 ELSE CAST(floor((pm - t) / 86400000) AS INTEGER) END AS lag_days,
       sum(copies)::BIGINT AS rows
FROM prior
GROUP BY ALL
