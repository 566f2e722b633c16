-- Imputed temperature statistics per vault 1000-1020 for 1-, 3- and 23-day windows from shard files.
WITH RECURSIVE lines AS (
    SELECT split_part(file_name, '/', 1) AS shard, file_name, line_no, regexp_replace(line, '\r$', '') AS line
    FROM report_lines
    WHERE line_no > 1
),
f AS (SELECT *, string_split(line, ',') AS fs FROM lines),
readings AS (
    SELECT shard, CAST(fs[1] AS BIGINT) AS t, CAST(fs[5] AS INTEGER) AS vault_id, CASE WHEN regexp_full_match(fs[26], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(fs[26]) AS DOUBLE)) THEN TRY_CAST(trim(fs[26]) AS DOUBLE) END AS x,
           row_number() OVER (PARTITION BY shard ORDER BY file_name, line_no) AS rn
    FROM f
    WHERE len(fs) >= 38 AND (regexp_full_match(fs[1], '[+-]?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(fs[5], '[+-]?[0-9]+') AND TRY_CAST(fs[5] AS INTEGER) IS NOT NULL)
),
walk(shard, rn, s, v) AS (
    SELECT shard, rn, CASE WHEN x IS NULL THEN 0.0 ELSE printf('%.3f', x / 2.0)::DOUBLE END, coalesce(x, 0.0)
    FROM readings WHERE rn = 1
    UNION ALL
    SELECT r.shard, r.rn, CASE WHEN r.x IS NULL THEN w.s ELSE printf('%.3f', (r.x + w.s) / 2.0)::DOUBLE END, coalesce(r.x, w.s)
    FROM walk w JOIN readings r ON r.shard = w.shard AND r.rn = w.rn + 1
),
windows(w, o) AS (VALUES (1, 0), (3, 2), (23, 13))
SELECT w AS window_days, ((r.t // 86400000 - o) // w * w + o + w) * 86400000 AS ts, r.vault_id,
       count(*) AS count,
       printf('%.3f', sum(CAST(k.v AS DECIMAL(38,10)))::VARCHAR::DOUBLE / count(*))::DOUBLE AS mean_s194,
       printf('%.3f', coalesce(stddev_samp(k.v), 0.0))::DOUBLE AS stddev_s194
FROM readings r JOIN walk k USING (shard, rn), windows
WHERE r.vault_id BETWEEN 1000 AND 1020
GROUP BY ALL
