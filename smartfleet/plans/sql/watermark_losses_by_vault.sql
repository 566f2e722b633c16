-- Readings per vault and window length that a one-day watermark would drop, given delivery order.
WITH per_seq AS (
    SELECT seq, vault_id, max(epoch_ms(event_time)) AS t, count(*) AS copies
    FROM drive_days WHERE vault_id IS NOT NULL GROUP BY ALL
),
prior AS (
    SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM per_seq
),
windows(w, o) AS (VALUES (1, 0), (3, 2), (23, 13))
SELECT w AS window_days, vault_id,
       sum(copies)::BIGINT AS readings,
       sum(CASE WHEN pm IS NOT NULL AND pm - 86400000 >= ((t // 86400000 - o) // w * w + o + w) * 86400000 THEN copies ELSE 0 END)::BIGINT AS lost,
       sum(CASE WHEN pm IS NOT NULL AND pm - 86400000 >= ((t // 86400000 - o) // w * w + o + w) * 86400000 THEN copies ELSE 0 END) / sum(copies) AS lost_share
FROM prior, windows
GROUP BY ALL
